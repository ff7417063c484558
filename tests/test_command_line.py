"""The command line passes a job its arguments, and loads can keep their store."""

import os
import tempfile

import pytest

from mintmark.__main__ import main
from mintmark.plans.inputs import sales
from mintmark.plans.serving_load import load_serving_store


def test_job_takes_arguments(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    sold = sales(spark, root).groupBy("token_id").count().orderBy("count", "token_id").first()
    out = tempfile.mkdtemp(prefix="run-") + "/history"
    main(["sales_reports.token_history", root, out, "--set", f"token={sold['token_id']}"])
    assert spark.read.parquet(out).where("interval = 3").count() == sold["count"]


def test_unknown_argument_is_an_error(spark, data_dir):
    with pytest.raises(SystemExit, match="takes no argument"):
        main(["sales_reports.token_history", data_dir, "unused", "--set", "colour=red"])


@pytest.mark.parametrize("load", [load_serving_store])
def test_second_load_into_a_lasting_store_appends_nothing(spark, data_dir, load):
    root, store = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="run-")
    assert load(spark, root, store=store).count() > 0
    assert load(spark, root, store=store).count() == 0
