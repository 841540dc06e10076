"""Preparation of language-model training data: filters, joins, extraction, tokens and packing.

Every module holds one operation on a DataFrame of texts; :mod:`gavel.llm.jobs`
applies each of them to the stored tables. Null texts count as empty throughout.
"""
