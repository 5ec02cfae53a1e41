"""Tests that the README examples work as written."""

import re
from pathlib import Path

from factorloom.cli import COMMANDS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_library_example_runs(spark, tiny_market):
    (example,) = re.findall(
        r"## Use the library.*?```python\n(.*?)```", README, re.DOTALL
    )
    namespace = {"spark": spark, "landed": tiny_market}
    exec(example, namespace)
    assert not namespace["dataset"].isEmpty()
    assert (
        not namespace["own_dataset"]
        .dropna(subset=["return_20d", "close_ma_60", "rsi", "label"])
        .isEmpty()
    )


def test_documented_cli_commands_and_options_exist():
    examples = re.findall(r"^factorloom (\S+) .*?(--.*)", README, re.MULTILINE)
    assert len(examples) > 10
    for command, args in examples:
        assert set(re.findall(r"--[a-z-]+", args)) <= set(COMMANDS[command][1])


def test_sketches_and_intervals_example_runs(spark, tiny_market):
    (example,) = re.findall(
        r"fill gaps in Spark.*?```python\n(.*?)```", README, re.DOTALL
    )
    namespace = {"spark": spark, "landed": tiny_market}
    exec(example, namespace)
    assert (
        not namespace["hot"].isEmpty()
        and namespace["by_industry"].count() == namespace["actions"].count()
    )
