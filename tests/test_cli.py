import inspect
import json

import pytest

from tabflow import cli
from tests.support import read_frame

REQUIRED_ARGS = {
    "ingest": ["--subject", "firms"],
    "passenger-score": ["--stack", "stack"],
    "train": [
        "--table",
        "ad_taps",
        "--key",
        "tap_id",
        "--label",
        "attributed",
        "--features",
        "app,os",
    ],
    "table": ["--query", "shop.also_viewed"],
}


@pytest.mark.parametrize("job", cli.JOBS)
def test_parsed_arguments_match_job_signature(job):
    args = vars(
        cli.build_parser().parse_args([job, "in", "out", *REQUIRED_ARGS.get(job, [])])
    )
    del args["master"]
    inspect.signature(cli.JOBS[args.pop("job")]).bind(None, **args)


def test_table_command_writes_query_result_to_parquet(spark, small, tmp_path, capsys):
    cli.main(["table", small, str(tmp_path), "--query", "firms.firm_base_preview"])
    assert json.loads(capsys.readouterr().out) == {
        "table": f"{tmp_path}/firm_base_preview.parquet"
    }
    assert len(read_frame(tmp_path, "firm_base_preview")) == 5


def test_export_supports_single_file_output(spark, small, tmp_path):
    cli.main(["passenger-export", small, str(tmp_path), "--single-file"])
    assert len(list(tmp_path.glob("passengers/*.csv"))) == 1
