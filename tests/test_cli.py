"""Every command of the command line runs and stores something. What it stores is tested with its job."""

import shutil
from functools import partial

import pytest

from hitwatch import cli
from hitwatch.session import run_concurrently
from tests.support import parse_timeline

# Arguments of each command, and a pattern for the files that it must leave below `{out}`.
CLI_CASES = {
    "reports": (
        "{log} {out}/h {out}/t {out}/r {out}/b --rejects {out}/bad",
        "bad/_SUCCESS",
    ),
    "trailing-reports": ("{log} {out}", "blocked.txt/part-*"),
    "variant-reports": ("{log} {out}", "hours.txt"),
    "bandwidth-reports": ("{log_lines} {out}", "resource_bytes.txt/part-*"),
    "publish-reports": ("{access_log} {out}/h {out}/t {out}/r {out}/b", "b/part-*"),
    "ingest-text": ("{log} {out}", "access_log.parquet/part-*"),
    "analyse-text": ("{log} {out}", "windows.txt"),
    "append-requests": ("{access_log} {out}", "day=*/part-*"),
    "review-hosts": ("{access_log} {host_bans} {out}", "evidence/part-*"),
    "ingest": ("{log_lines} {out}", "kind=requests/day=*/part-*"),
    "load-files": ("{log_files} {out}", "ledger/run=0/part-*"),
    "merge-totals": (
        "{log_lines} {out} --start-from {access_log}",
        "totals/turn=1/part-*",
    ),
    "refresh-daily": ("{log_lines} {out}", "rankings/day=*/part-*"),
    "export": ("{access_log} {out}", "day=*/part-*"),
    "merge-bans": ("{access_log} {host_bans} {out}", "ban_list/part-*"),
    "sketch-hosts": ("{access_log} {out}", "part-*"),
    "train-abuse-model": ("{access_log} {host_labels} {model} {out}", "part-*"),
    "query": ("top_hosts {data} --out {out}", "part-*"),
    "watch-files": ("{log} {out}", "log/kind=requests/*/*/part-*"),
    "watch-lines": ("{log_lines} {out}", "hosts.txt"),
    "watch-logins": (
        "alerts {access_log} {out} --policy 2,60,900",
        "alerts/recent/*/*/part-*",
    ),
    "watch-traffic": ("top-hosts {access_log} {out}", "ranking/turn=0/part-*"),
    "watch-bans": ("{access_log} {host_bans} {out}", "matches/recent/*/*/part-*"),
    "score-hosts": ("{access_log} {model} {out}", "part-*"),
    "maintain-store": ("{out} 2025-06-02", "day=*/part-*"),
}


def test_every_command_stores_its_output(spark, data_root, tmp_path):
    assert set(CLI_CASES) == {
        command.__name__.replace("_", "-") for command in cli.COMMANDS
    }
    inputs = {
        "data": data_root / "sf0.001",
        "log": tmp_path / "log",
        "model": tmp_path / "model",
    }
    inputs["log"].mkdir()
    (inputs["log"] / "a.log").write_text(
        "\n".join(row["raw"] for row in parse_timeline("aF0 aF1 aF2 aG3"))
    )
    for table in ("access_log", "log_lines", "log_files", "host_bans", "host_labels"):
        inputs[table] = tmp_path / table
        inputs[table].mkdir()
        shutil.copy(inputs["data"] / f"{table}.parquet", inputs[table])

    def run(command):
        arguments, output = CLI_CASES[command]
        cli.main(
            [
                command,
                *(
                    word.format(**inputs, out=tmp_path / command)
                    for word in arguments.split()
                ),
            ]
        )
        assert list((tmp_path / command).glob(output)), command

    *independent, needs_model, needs_store = CLI_CASES
    run_concurrently(spark, *(partial(run, command) for command in independent))
    run(needs_model)
    shutil.copytree(tmp_path / "append-requests", tmp_path / needs_store)
    run(needs_store)


def test_no_command_writes_into_its_input(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        cli.main(
            ["export", f"{tmp_path}/table", f"{tmp_path}/table/../table/day=2025-06-01"]
        )


def test_unknown_query_is_answered_with_the_known_ones(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "top_host", "anywhere"])
    assert "top_hosts" in capsys.readouterr().err
