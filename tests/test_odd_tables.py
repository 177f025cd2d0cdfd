"""The archive copy with nulls, repeated rows and repeated keys must load cleanly."""

from pyspark.sql import functions as F

from needledrop.operators import quality
from needledrop.operators import frontier as FR
from needledrop.operators.warehouse import TABLE_KEYS
from needledrop.plans.build import audit_rules_list
from needledrop.plans.warehouse import ReviewWarehouse
from needledrop.sources import archive


def test_odd_tables_load_with_unique_keys(spark, data_dir):
    base = f"{data_dir}/odd"
    wh = ReviewWarehouse.from_archive(spark, base)
    assert wh.records.groupBy("url").count().where("count > 1").count() == 0
    for name, key in TABLE_KEYS.items():
        if name == "artist_review_map":
            continue  # two names with one id on a page are kept and reported
        r = quality.key_violations(wh.table(name), name, key).first()
        assert r["duplicate_keys"] == 0, name
    flat = wh.reviews_flat
    assert flat.count() == wh.table("reviews").count()
    report = quality.audit(wh.relations(), audit_rules_list(archive.audit_rules(spark, base)), spark).collect()
    assert len(report) == archive.audit_rules(spark, base).distinct().count()


def test_odd_listing_and_snapshot_reports_run(spark, data_dir):
    base = f"{data_dir}/odd"
    pages = archive.listing_pages(spark, base)
    chosen = FR.chosen_listing_fetches(pages)
    assert chosen.groupBy("page_no").count().where("count > 1").count() == 0
    report = FR.duplicate_report(archive.snapshots(spark, base))
    assert report.where(F.col("rows") < 2).count() == 0
