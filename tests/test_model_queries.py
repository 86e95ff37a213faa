"""Tests for the named model queries, run with full-size models on the shop dataset.

Each query must score exactly the expected rows and rank actual buyers at least as well as a baseline
that ranks by cart event count.
"""

from datetime import date

import pytest

from cartcast.queries import behavior, live, predictions, sql
from cartcast.queries.season import FEED_DAYS
from cartcast.schema import COUNT_COLUMNS, FEATURE_COLUMNS
from cartcast.session import run_concurrently
from tests.support import assert_same_table, data_dir, connect_duckdb, roc_auc

pytestmark = pytest.mark.slow

TARGET_DAY_SQL = "DATE '2014-12-19'"


def label_from_feed_sql(source_sql: str, day: str) -> str:
    """Return SQL that labels the rows of `source_sql` using the feed's purchases on `day`."""
    return f"""
    SELECT COLUMNS(lambda name: name <> 'label'),
           (({day}, user_id, item_id) IN (
               SELECT (time_day, user_id, item_id) FROM live WHERE behavior_type = 4))::DOUBLE AS label
    FROM ({source_sql})"""


def candidates_sql(days: str, source: str = "events") -> str:
    return f"SELECT * RENAME (label_day AS target_day) FROM ({sql.select_examples(days, source=source)}) WHERE type_4 < 5"


def point_in_time_candidates_sql(day: date) -> str:
    """Return SQL for the candidates on `day`, using the log and only the deliveries received before that day."""
    known_events_sql = sql.select_events(
        sql.LOG_AND_FEED,
        f"{sql.IS_IN_CATALOG} AND coalesce(received_at < DATE '{day}', true)",
    )
    return candidates_sql(sql.days(day), f"({known_events_sql})")


# Maps each query to (SQL for the expected rows with their counts and true labels, key columns identifying each model).
EXPECTED = {
    predictions.predict_short_window: (
        label_from_feed_sql(
            f"FROM {sql.totals_subquery('2014-12-19')} WHERE type_4 < 5", TARGET_DAY_SQL
        ),
        [],
    ),
    predictions.predict_long_window: (
        label_from_feed_sql(
            f"FROM {sql.totals_subquery('2014-12-19', 4)} WHERE type_4 < 5",
            TARGET_DAY_SQL,
        ),
        [],
    ),
    predictions.predict_from_day_rows: (
        label_from_feed_sql(
            "FROM daily WHERE time_day BETWEEN '2014-12-16' AND '2014-12-18'",
            TARGET_DAY_SQL,
        ),
        [],
    ),
    predictions.nightly_scoring: (
        f"""SELECT * REPLACE (if(target_day < {TARGET_DAY_SQL}, label, NULL) AS label)
        FROM ({candidates_sql(sql.days("2014-12-17", "2014-12-18", "2014-12-19"))})""",
        [],
    ),
    predictions.walk_forward_backtest: (
        candidates_sql(sql.days("2014-12-16", "2014-12-17", "2014-12-18")),
        ["target_day"],
    ),
    predictions.sampling_ratio_sweep: (
        f"""FROM {sql.totals_subquery("2014-12-18")}, (VALUES (10), (20), (30)) ratios(ratio),
        (VALUES (30), (100)) sizes(tree_count) WHERE type_4 < 20""",
        ["ratio", "tree_count"],
    ),
    predictions.cross_validate_day_rows: (
        f"""SELECT if(label_day = '2014-12-18', 'test', 'train') AS dataset, label_day, daily.*, label
        FROM ({sql.select_examples(sql.days("2014-12-16", "2014-12-17", "2014-12-18"))}) JOIN daily USING (user_id, item_id)
        WHERE time_day BETWEEN label_day - 3 AND label_day - 1""",
        ["dataset", "fold"],
    ),
    predictions.daily_prediction_cycle: (
        label_from_feed_sql(
            " UNION ALL ".join(point_in_time_candidates_sql(day) for day in FEED_DAYS),
            "target_day",
        ),
        ["target_day"],
    ),
    predictions.train_holdout_model: (f"FROM {sql.POOLED_EXAMPLES}", ["side"]),
    live.stream_scoring: (
        candidates_sql(
            "SELECT DISTINCT time_day + ahead::INT FROM live, range(1, 4) days(ahead)",
            "live",
        ),
        [],
    ),
}
OTHER_MODEL_QUERIES = [
    predictions.predict_from_prepared_tables,
    predictions.history_model_backtest,
    predictions.boosting_curve,
    predictions.feature_importance,
    predictions.cold_pair_candidates,
    predictions.cold_pair_backtest,
]


@pytest.fixture(scope="module")
def results(spark):
    """Run the queries concurrently, since fitting mostly waits on small Spark jobs."""
    queries = [*EXPECTED, *OTHER_MODEL_QUERIES]
    return dict(
        zip(
            queries,
            run_concurrently(
                spark, lambda query: query(spark, data_dir("sf0.1")).toArrow(), queries
            ),
        )
    )


@pytest.fixture(scope="module")
def shop():
    connection = connect_duckdb(data_dir("sf0.1"))
    connection.sql(sql.select_events()).create("events")
    connection.sql(sql.select_events("behavior_feed")).create("live")
    connection.sql(
        f"SELECT time_day, user_id, item_id, {sql.COUNT_EXPRS} FROM events GROUP BY ALL"
    ).create("daily")
    return connection


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_scores_expected_rows_and_beats_cart_count_baseline(results, shop, query):
    expected_sql, model_keys = EXPECTED[query]
    scored = results[query].to_pandas()
    expected = shop.sql(expected_sql).to_arrow_table().to_pandas()
    joined = scored.merge(expected).assign(model=0)
    assert len(joined) == len(scored) == len(expected)
    assert joined.probability.between(0, 1).all()
    if "prediction" in joined:
        assert (joined.prediction == (joined.probability > 0.5)).all()
    for _, model_rows in joined.groupby(["model", *model_keys]):
        assert model_rows.groupby(COUNT_COLUMNS).probability.nunique().max() == 1
        labeled = model_rows.dropna(subset="label")
        assert roc_auc(labeled.label, labeled.probability) > roc_auc(
            labeled.label, labeled.type_3
        )


def test_prepared_candidate_scores_beat_cart_count_baseline_on_examples(results, shop):
    scored = results[predictions.predict_from_prepared_tables].to_pandas()
    expected = shop.sql(
        f"""FROM (SELECT row_id, user_id, item_id, {sql.parse_count_columns("type_4")} FROM scoring_examples)
        WHERE {sql.HAS_IDS_AND_COUNTS} AND type_4 < 5"""
    ).df()
    assert len(scored.merge(expected)) == len(scored) == len(expected)
    scores_by_counts = scored[[*COUNT_COLUMNS, "probability"]].drop_duplicates()
    examples = (
        shop.sql(f"FROM {sql.POOLED_EXAMPLES}")
        .df()
        .merge(scores_by_counts, validate="many_to_one")
    )
    assert roc_auc(examples.label, examples.probability) > roc_auc(
        examples.label, examples.type_3
    )


def test_history_features_match_reference_sql_and_improve_auc(results, shop):
    actual = results[predictions.history_model_backtest]
    expected = shop.sql(f"""
        WITH earlier AS (SELECT *, (behavior_type = 4)::INT AS bought FROM events WHERE time_day < '2014-12-18')
        SELECT user_id, item_id, {sql.COUNT_COLUMNS}, idle_hours, user_buy_share, item_buy_share, label
        FROM {sql.totals_subquery("2014-12-18")}
        JOIN (SELECT user_id, item_id, date_diff('hour', max(event_hour), TIMESTAMP '2014-12-18') AS idle_hours
              FROM earlier GROUP BY ALL) USING (user_id, item_id)
        JOIN (SELECT user_id, avg(bought) AS user_buy_share FROM earlier GROUP BY ALL) USING (user_id)
        JOIN (SELECT item_id, avg(bought) AS item_buy_share FROM earlier GROUP BY ALL) USING (item_id)
        WHERE type_4 < 5""").to_arrow_table()
    assert_same_table(
        actual.drop_columns(["count_probability", "history_probability"]), expected
    )
    scored = actual.to_pandas()
    cart_auc, count_auc, history_auc = (
        roc_auc(scored.label, scored[name]) for name in ["type_3", *scored.columns[-2:]]
    )
    assert scored.groupby(COUNT_COLUMNS).count_probability.nunique().max() == 1
    assert cart_auc < count_auc < history_auc - 0.01


def test_boosting_log_loss_beats_base_rate_prediction(results, shop):
    curve = results[predictions.boosting_curve].to_pandas().sort_values("tree_count")
    [(baseline_loss,)] = shop.sql(f"""
        SELECT avg(-ln(if(label = 1, share, 1 - share))) FILTER (sample_name = 'test')
        FROM (SELECT *, avg(label) FILTER (sample_name = 'train') OVER () AS share
              FROM {sql.POOLED_EXAMPLES})""").fetchall()
    assert list(curve.tree_count) == list(range(1, 101))
    assert curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
    assert (
        curve.test_loss[curve.is_best].item() == curve.test_loss.min() < baseline_loss
    )


def test_all_nine_features_are_ranked(results):
    ranking = results[predictions.feature_importance].to_pandas().sort_values("rank")
    assert sorted(ranking.feature) == FEATURE_COLUMNS
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )


def test_preference_model_beats_best_sellers_on_next_day_cold_purchases(results, shop):
    shop.register("proposed", results[predictions.cold_pair_candidates])
    [(overlap, preference_hits, best_seller_hits)] = shop.sql(
        f"""
        WITH warm AS {sql.totals_subquery("2014-12-19", 6)},
        bought AS (SELECT DISTINCT user_id, item_id FROM live WHERE behavior_type = 4 AND time_day = {TARGET_DAY_SQL}),
        best_sellers AS (
            FROM (SELECT DISTINCT user_id FROM bought) CROSS JOIN
                 (SELECT item_id, count(DISTINCT user_id) AS buyers FROM events WHERE behavior_type = 4 GROUP BY ALL)
            ANTI JOIN warm USING (user_id, item_id)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, item_id) <= 10)
        SELECT (SELECT count(*) FROM proposed JOIN warm USING (user_id, item_id)),
               (SELECT count(*) FROM proposed JOIN bought USING (user_id, item_id)),
               (SELECT count(*) FROM best_sellers JOIN bought USING (user_id, item_id))"""
    ).fetchall()
    assert overlap == 0
    assert preference_hits > best_seller_hits


def test_cold_backtest_counts_uncovered_purchases_and_favors_preference_model(
    results, shop
):
    backtest = (
        results[predictions.cold_pair_backtest]
        .to_pandas()
        .set_index(["model", "place"])
    )
    coverage = (
        shop.sql(behavior.LOOKBACK_COVERAGE_SQL)
        .filter("label_day = '2014-12-18' AND lookback = 6")
        .df()
    )
    assert set(backtest.cold_purchases) == set(coverage.cold_pairs)
    assert backtest.recall["tastes", 10] > backtest.recall["popularity", 10]
