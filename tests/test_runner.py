"""The command-line runner and where jobs put their tables."""

import os

import pytest

from pantry.__main__ import main, resolve
from pantry.plans import loyalty
from pantry.session import WORKSPACE_CONF, workspace
from pantry.sources.store import read_table
from tests.conftest import data_dir


def test_resolve_names_jobs_only():
    assert resolve("loyalty.customer_spend") is loyalty.customer_spend
    for bad in ("customer_spend", "os.system", "loyalty._pm", "loyalty.nothing"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_runner_writes_the_result(spark, tmp_dir, capsys):
    out = os.path.join(tmp_dir, "top_item")
    main(["loyalty.top_item", os.path.join(data_dir(), "sf0.001"), "--write", out, "--show", "1"])
    assert read_table(spark, out).count() == 1
    assert "times_purchased" in capsys.readouterr().out


def test_workspace_follows_the_session_setting(spark, tmp_dir):
    before = spark.conf.get(WORKSPACE_CONF)
    try:
        spark.conf.set(WORKSPACE_CONF, tmp_dir + "/")
        assert workspace(spark) == tmp_dir
    finally:
        spark.conf.set(WORKSPACE_CONF, before)
