"""Research tables and exports."""

import os

import pytest

from tests import golden
from wardseries.plans import exports, quality
from wardseries.plans.pipelines import ventilation_cohort
from wardseries.sources.tables import read_long


@pytest.mark.parametrize("name", sorted(exports.EXPORTS))
def test_exports_read_back_and_refuse_to_overwrite(spark, scratch_dir, name):
    root = golden.write_tables(spark, f"{scratch_dir}/tables")
    written = exports.write_export(spark, root, name, f"{scratch_dir}/export")
    wanted = exports.EXPORTS[name][0](spark, root)
    assert written.columns == wanted.columns and written.count() > 0
    assert sorted(map(str, written.collect())) == sorted(map(str, wanted.collect()))
    with pytest.raises(Exception, match="already exists"):
        exports.write_export(spark, root, name, f"{scratch_dir}/export")


def test_quality_tables_hold_every_row(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    quality.write_validated(spark, root, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    clean, quarantine = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("clean", "quarantine"))
    assert quarantine.where("Reason is null").isEmpty() and not quarantine.isEmpty()
    together, rows = clean.unionByName(quarantine.drop("Reason")), read_long(spark, root)
    assert together.exceptAll(rows).collect() == [] and together.count() == rows.count()
    quality.write_deduplicated(spark, root, f"{scratch_dir}/unique")
    counts = {r.Source: r.DistinctRows for r in quality.dedupe_exact_rows(spark, root).collect()}
    assert {name: spark.read.parquet(f"{scratch_dir}/unique/{name}.parquet").count() for name in counts} == counts
