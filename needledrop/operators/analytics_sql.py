"""Reference SQL (DuckDB dialect) for the analytic queries, over the warehouse
tables and views registered under their own names.  The test suite runs these
on the same tables and compares the results with the DataFrame versions."""

# Mean score and best-new-music share of standard reviews per genre and year.
GENRE_YEAR_SCORES = """
SELECT g.genre, CAST(year(s.pub_date) AS INT) AS pub_year,
       COUNT(DISTINCT s.review_url) AS reviews, AVG(s.score) AS avg_score,
       COUNT(*) FILTER (WHERE s.best_new_music) * 1.0
         / NULLIF(COUNT(s.best_new_music), 0) AS bnm_share
FROM standard_reviews_flat s
LEFT JOIN (SELECT DISTINCT review_url, genre FROM genre_review_map) g USING (review_url)
GROUP BY 1, 2
"""

# Per author: reviews, standard reviews, mean card score and active period.
AUTHOR_ACTIVITY = """
WITH a AS (SELECT DISTINCT review_url, author FROM author_review_map)
SELECT a.author, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE r.is_standard_review) AS standard_reviews,
       (SELECT AVG(t.score) FROM tombstones t
         WHERE t.review_url IN (SELECT review_url FROM a a2 WHERE a2.author = a.author)) AS avg_score,
       MIN(r.pub_date) AS first_pub, MAX(r.pub_date) AS last_pub
FROM a JOIN reviews r USING (review_url)
GROUP BY a.author
"""

# Per record label: releases, reviews, mean score and best-new-music releases.
LABEL_SCORES = """
SELECT m.label, COUNT(DISTINCT t.review_tombstone_id) AS releases,
       COUNT(DISTINCT t.review_url) AS reviews, AVG(t.score) AS avg_score,
       COUNT(*) FILTER (WHERE t.best_new_music) AS bnm_releases
FROM (SELECT DISTINCT review_tombstone_id, label FROM tombstone_label_map) m
JOIN tombstones t USING (review_tombstone_id)
GROUP BY m.label
"""

# Distribution of card scores with cumulative share.
SCORE_HISTOGRAM = """
SELECT score, COUNT(*) AS cards, COUNT(*) FILTER (WHERE best_new_music) AS bnm_cards,
       SUM(COUNT(*)) OVER (ORDER BY score) * 1.0 / SUM(COUNT(*)) OVER () AS cumulative_share
FROM tombstones WHERE score IS NOT NULL GROUP BY score
"""

# Reviews per year and how many carry a best-new badge.
BEST_NEW_MUSIC_BY_YEAR = """
SELECT CAST(year(r.pub_date) AS INT) AS pub_year, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE b.bnm) AS bnm_reviews, COUNT(*) FILTER (WHERE b.bnr) AS bnr_reviews,
       COUNT(*) FILTER (WHERE b.bnm) * 1.0 / COUNT(*) AS bnm_share
FROM reviews r LEFT JOIN (
  SELECT review_url, bool_or(coalesce(best_new_music, false)) AS bnm,
         bool_or(coalesce(best_new_reissue, false)) AS bnr
  FROM tombstones GROUP BY review_url) b USING (review_url)
GROUP BY 1
"""

# Cards per gap between publication year and earliest release year.
RELEASE_LAG_DISTRIBUTION = """
SELECT CAST(year(r.pub_date) - y.first_year AS INT) AS lag_years, COUNT(*) AS cards,
       COUNT(*) FILTER (WHERE r.is_standard_review) AS standard_cards
FROM (SELECT review_tombstone_id, MIN(release_year) AS first_year
      FROM tombstone_release_year_map GROUP BY 1) y
JOIN tombstones t USING (review_tombstone_id) JOIN reviews r USING (review_url)
GROUP BY 1
"""

# Reviews with two or more cards: count, score spread and titles in card order.
MULTI_RELEASE_SUMMARY = """
SELECT review_url, COUNT(*) AS cards, MIN(score) AS min_score, MAX(score) AS max_score,
       AVG(score) AS avg_score, string_agg(title, ' | ' ORDER BY picker_index) AS titles
FROM tombstones GROUP BY review_url HAVING COUNT(*) >= 2
"""

# Top-k standard reviews per year, ties kept (k = 10).
TOP_REVIEWS_PER_YEAR = """
SELECT * FROM (
  SELECT CAST(year(pub_date) AS INT) AS pub_year,
         CAST(rank() OVER (PARTITION BY year(pub_date) ORDER BY score DESC) AS INT) AS rank,
         review_url, title, artists, score
  FROM standard_reviews_flat) WHERE rank <= 10
"""

# Per label and publication year: cards, reviews, mean score, best-new-music cards.
LABEL_YEAR_TRENDS = """
SELECT m.label, CAST(year(r.pub_date) AS INT) AS pub_year, COUNT(*) AS cards,
       COUNT(DISTINCT t.review_url) AS reviews, AVG(t.score) AS avg_score,
       COUNT(*) FILTER (WHERE t.best_new_music) AS bnm_cards
FROM (SELECT DISTINCT review_tombstone_id, label FROM tombstone_label_map) m
JOIN tombstones t USING (review_tombstone_id) JOIN reviews r USING (review_url)
GROUP BY 1, 2
"""

QUERIES = {
    "label_year_trends": LABEL_YEAR_TRENDS,
    "genre_year_scores": GENRE_YEAR_SCORES,
    "author_activity": AUTHOR_ACTIVITY,
    "label_scores": LABEL_SCORES,
    "score_histogram": SCORE_HISTOGRAM,
    "best_new_music_by_year": BEST_NEW_MUSIC_BY_YEAR,
    "release_lag_distribution": RELEASE_LAG_DISTRIBUTION,
    "multi_release_summary": MULTI_RELEASE_SUMMARY,
    "top_reviews_per_year": TOP_REVIEWS_PER_YEAR,
}
