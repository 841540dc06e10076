"""The command lines on small files: a ranking is published, then listings are answered from it."""

import json

import pytest

from gavel.launch import main
from gavel.sources.history_store import read_history
from gavel.sources.vehicle_stream import MESSAGE_SCHEMA
from gavel.sources.workspace import new_run_folder
from gavel.streaming.jobs import read_sink_values
from tests.helpers import BUSY, QUIET, bids_on
from tests.test_streaming import PAYLOADS, _message


def test_rank_then_advise(spark):
    run = new_run_folder(spark, "launch")
    keys = ("bidding_timestamp", "trader_id", "vehicle_id")
    lines = [(json.dumps(dict(zip(keys, bid, strict=True))),) for bid in bids_on(BUSY, 3) + bids_on(QUIET, 1)]
    spark.createDataFrame(lines, "value STRING").write.text(f"{run}/bids")
    records = [(json.dumps({"trader_id": t, "specialised_categories": "Pickup"}),) for t in (BUSY, QUIET)]
    spark.createDataFrame(records, "value STRING").write.text(f"{run}/traders")
    folders = [f"--{name}={run}/{name}" for name in ("bids", "traders", "history", "staging")]
    main(["rank", *folders, "--top", "1", "--run-time", "2024-07-01T00:00:00+00:00"])
    assert [r.category_top_traders for r in read_history(spark, f"{run}/history").collect()] == [f"[{BUSY}]"]

    spark.createDataFrame([_message(spark, 0, PAYLOADS[0])], MESSAGE_SCHEMA).write.parquet(f"{run}/messages")
    folders = [f"--{name}={run}/{name}" for name in ("history", "checkpoint", "messages", "sink")]
    main(["advise", *folders, "--once"])
    assert [r.value for r in read_sink_values(spark, f"{run}/sink").collect()] == [
        f'{{"vehicle_id":"v1","category_top_traders":"[{BUSY}]"}}'
    ]


@pytest.mark.parametrize("arguments", [["rank", "--bids", "b", "--traders", "t", "--staging", "s"], ["advise", "--history", " "]])
def test_missing_or_blank_arguments_are_named(spark, capsys, arguments):
    with pytest.raises(SystemExit):
        main(arguments, spark)
    assert "--history" in capsys.readouterr().err.splitlines()[-1]
