import math

import duckdb
import pytest

from needledrop.operators import analytics as A
from needledrop.operators.analytics_sql import QUERIES
from needledrop.plans.warehouse import ReviewWarehouse


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return ReviewWarehouse.from_archive(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def duck(warehouse):
    con = duckdb.connect()
    for name, df in warehouse.relations().items():
        con.register(name, df.toPandas())
    return con


def spark_result(name, wh):
    t = wh.tables
    return {
        "genre_year_scores": lambda: A.genre_year_scores(wh.standard_reviews_flat, t["genre_review_map"]),
        "author_activity": lambda: A.author_activity(t),
        "label_scores": lambda: A.label_scores(t),
        "score_histogram": lambda: A.score_histogram(t["tombstones"]),
        "best_new_music_by_year": lambda: A.best_new_music_by_year(t),
        "release_lag_distribution": lambda: A.release_lag_distribution(t),
        "multi_release_summary": lambda: A.multi_release_summary(t["tombstones"]),
        "top_reviews_per_year": lambda: A.top_reviews_per_year(wh.standard_reviews_flat),
        "label_year_trends": lambda: A.label_year_trends(t),
    }[name]()


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(name, warehouse, duck):
    df = spark_result(name, warehouse)
    ours = normalise(tuple(r) for r in df.collect())
    ref_df = duck.execute(QUERIES[name]).fetchdf()[df.columns]
    ref = normalise(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
                    for r in ref_df.astype(object).where(ref_df.notna(), None).itertuples(index=False))
    assert len(ours) == len(ref)
    assert ours == ref
