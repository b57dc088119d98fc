"""Tests that run every CLI command as documented in the README."""

import json
import re
import shlex
from pathlib import Path

import pytest

from emberline.cli.main import COMMANDS, build_parser, main
from emberline.detector.store import DOCUMENT_NAME
from emberline.jobs.retention import retained_table
from emberline.plans.catalog import all_queries
from emberline.sources.tables import SCHEMAS, read_table, table_path

# Each of these commands writes a table to {output}.
SINGLE_COMMANDS = [
    "daily-alerts {sensor_readings} {archive} {output} --first 2025-04-02 --last 2025-04-03",
    "train-daily {sensor_readings} {model} {output}",
    "validate {sensor_readings} {output} {rejects}",
    "deduplicate {sensor_readings} {output}",
    "hourly {sensor_readings} {output}",
    "resample {sensor_readings} {output}",
    "forecast {sensor_readings} 2025-04-03 {output}",
    "feature-table {sensor_readings} {output}",
    "feature-table {sensor_readings} {output} --load-date 2025-04-02",
    "merge-history {topic_messages} {output} --readings {sensor_readings}",
    "publish {device_records} {root} --topic output",
    "compact {landed_files} {output} {rejects}",
    "backfill {landed_files} {archive} {output} {rejects}",
    "query top_anomalies {archive} --output {output}",
    "replay {topic_messages} {output}",
    "stream-ingest {topic_messages} {output} {rejects} {progress}",
    "stream-late {topic_messages} {output} {progress}",
    "stream-features {topic_messages} {output} {progress} --max-disorder 300",
    "stream-alerts {topic_messages} {archive} {output} {rejects} {progress}",
    "stream-scores {topic_messages} {archive} {output} {progress}",
    "stream-retraining {topic_messages} {model} {output} {progress}",
    "stream-status {topic_messages} {output} {progress}",
    "stream-windows {topic_messages} {output} {progress}",
    "stream-silences {topic_messages} {output} {progress}",
    "stream-files {landed_files} {output} {rejects} {progress}",
]


@pytest.fixture
def emberline(odd_archive, tmp_path, capsys, few_partitions):
    """Provide a function that runs a CLI command and returns its stdout."""
    paths = {name: table_path(odd_archive, name) for name in SCHEMAS}
    paths |= {
        name: tmp_path / name
        for name in ("output", "rejects", "progress", "model", "features", "store")
    }

    def run(line: str) -> str:
        main(
            [
                arg.format(archive=odd_archive, root=tmp_path, **paths)
                for arg in line.split()
            ]
        )
        return capsys.readouterr().out

    return run


def has_rows(spark, path: Path) -> bool:
    return not spark.read.parquet(str(path)).isEmpty()


@pytest.mark.parametrize("line", SINGLE_COMMANDS, ids=lambda line: line.split()[0])
def test_command_writes_output_table(spark, emberline, tmp_path, line):
    emberline(line)
    assert has_rows(spark, tmp_path / "output")


def test_csv_detection_retraining_and_rescoring_workflow(spark, emberline, tmp_path):
    assert "moving_avg_temp" in emberline("features {csv_lines} {features}")
    emberline("detect {features} {model} {output} --trees 10 --contamination 0.02")
    emberline("train {features} {model} --trees 20 --contamination 0.1 --seed 7")
    model_json = json.loads((tmp_path / "model" / DOCUMENT_NAME).read_text())
    assert [
        model_json[name] for name in ("n_estimators", "contamination", "random_state")
    ] == [20, 0.1, 7]
    assert "raised" in emberline("rescore {features} {model} {output}")
    emberline("score {features} {model} {root}/fresh")
    assert (
        spark.read.parquet(f"{tmp_path}/fresh").count()
        == spark.read.parquet(f"{tmp_path}/output").count()
    )


def test_land_inventory_and_summary_workflow(emberline):
    emberline("land {upload_batches} {device_records} {store}")
    assert "s1/g0/temperature_data_20250401_000000.json" in emberline(
        "inventory {store}"
    )
    assert re.search(
        r"n_unreadable +\| 0", emberline("summary {store} {output} {rejects}")
    )


def test_maintenance_commands_write_output_tables(
    spark, emberline, odd_archive, tmp_path
):
    retained_table(spark, f"{tmp_path}/kept").replace(
        read_table(spark, odd_archive, "sensor_readings")
    )
    emberline("retain {root}/kept {fault_reports} {root}/hours 2025-04-09")
    emberline("land {upload_batches} {device_records} {store}")
    emberline("refresh {store} {output} {rejects}")
    emberline(
        "stream-outcomes {topic_messages} {archive} {root} {progress} --partitions 3"
    )
    assert all(
        has_rows(spark, tmp_path / name)
        for name in ("hours", "output", "alerts", "readings", "quarantine")
    )


def test_failure_training_and_scoring_workflow(spark, emberline, tmp_path):
    emberline("train-failures {sensor_readings} {fault_reports} 2025-04-03 {model}")
    emberline("rate-failures {sensor_readings} {model} {output}")
    assert has_rows(spark, tmp_path / "output")


def test_topic_to_alerts_writes_all_tables(spark, emberline, tmp_path):
    emberline("topic-to-alerts {topic_messages} {root}")
    assert all(
        has_rows(spark, tmp_path / name)
        for name in ("readings", "rejects", "features", "alerts")
    )


def test_rejects_output_path_equal_to_input_path(emberline):
    with pytest.raises(SystemExit):
        emberline("deduplicate {output} {output}/")


def test_queries_are_listed_and_shown(emberline):
    assert [line.split()[0] for line in emberline("list-queries").splitlines()] == list(
        all_queries()
    )
    assert "avg_temp: double" in emberline("query temperature_summary {archive}")
    with pytest.raises(SystemExit, match="no query 'nonsense'"):
        emberline("query nonsense {archive}")


def test_readme_lists_all_commands_and_queries_and_examples_parse():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    names = [
        *all_queries(),
        *(command.__name__.replace("_", "-") for command in COMMANDS),
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []
    for example in re.findall(
        r"^python -m emberline (?!.*--help)(.*)$",
        readme.replace("\\\n", ""),
        re.MULTILINE,
    ):
        build_parser().parse_args(shlex.split(example, comments=True))
