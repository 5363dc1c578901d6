"""End-to-end tests for the CLI, the nightly batch, backfills and empty inputs."""

import json

import pytest

from cardpulse import cli
from cardpulse.catalog import batch_jobs, streaming_jobs, warehouse_jobs
from cardpulse.jobs import engines, nightly
from cardpulse.jobs.scoring import customer_priority
from cardpulse.rules import DEFAULT_RULES, Rules
from cardpulse.sources.csv_files import write_csv
from tests.builders import AS_OF, make_transaction, days_ago, write_inputs
from tests.support import collect_sorted_rows, stop

AS_OF_ARGS = ["--as-of", str(AS_OF)]


def test_cli_passes_date_rules_and_parameters(spark, tmp_path):
    transactions = [
        make_transaction(customer, 9, 200, "TEST_PREP") for customer in (1, 2)
    ]
    inputs = write_inputs(
        tmp_path / "in", customers=[{}, {}], transactions=transactions
    )
    (tmp_path / "rules.json").write_text(
        DEFAULT_RULES.with_weights({"higher_education": [0, 100, 0]}).to_json()
    )
    options = [
        "--as-of",
        str(days_ago(199)),
        "--rules",
        str(tmp_path / "rules.json"),
        "--set",
        "customer_ids=[2]",
    ]
    assert (
        cli.main(
            [
                "run",
                "customer_evidence",
                "--input",
                inputs,
                "--save",
                str(tmp_path / "result"),
                *options,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "customer_id", "edu_score"
    ) == [(2, 0.1)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["customer_rfm", *AS_OF_ARGS], "needs --output"),
        (["rfm_raw", "--set", "colour=red", *AS_OF_ARGS], "does not take colour"),
        (["no_such_job"], "invalid choice"),
        (["rfm_raw"], "needs --as-of"),
    ],
)
def test_cli_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", *arguments, "--input", "anywhere"])
    assert complaint in capsys.readouterr().err


def test_cli_lists_jobs_and_rules(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(
        batch_jobs() | warehouse_jobs()
    ) + len(streaming_jobs())
    cli.main(["rules"])
    assert Rules.from_json(capsys.readouterr().out) == DEFAULT_RULES
