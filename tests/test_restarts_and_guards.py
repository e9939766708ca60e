"""Stopped loads, source naming, report tables and seed headers: nothing may be lost without an error."""

from __future__ import annotations

import uuid

import pytest

from orderlake.functions.stamps import stamp_run_date
from orderlake.session import new_work_dir
from orderlake.sources import catalog as C


def test_publishing_refuses_rows_that_do_not_fit_the_table(spark):
    database = f"orderlake_{uuid.uuid4().hex[:12]}"
    C.ensure_database(spark, database, new_work_dir(spark, "test-fit"))
    whole = spark.createDataFrame([(1,)], "revenue bigint")
    C.publish_partition(spark, whole, f"{database}.report", "2023-04-10")
    for other in ("cast(revenue as decimal(28,2)) revenue", "1 as product_id"):
        with pytest.raises(ValueError, match="do not fit"):
            C.publish_partition(spark, whole.selectExpr("revenue" if "product" in other else other, *(
                [other] if "product" in other else [])), f"{database}.report", "2023-04-10")
