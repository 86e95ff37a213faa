"""Candidate generation for cold user-item pairs, which have no events in the lookback window.

A user's next item is modelled as a mixture of three components:

* habit: a previously seen item, in proportion to the user's interest in it;
* taste: a category in proportion to the user's interest in it, then an item by its popularity in that category;
* popularity: any item by its global popularity.

A pair's score is the mixture probability. Within a `shelf` (a category or the whole shop), unseen items
rank the same for every user. A user's top k items therefore come from their history and the top-ranked items
of their shelves, which gives the exact top k without a cross join of users and items.
"""

import math
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import days_before, shift_date
from cartcast.functions.features import weighted_counts
from cartcast.functions.masks import behavior_masks, mask_counts
from cartcast.operators.catalog import dedupe_catalog
from cartcast.operators.events import restrict_to_catalog, valid_events
from cartcast.operators.frames import union_all
from cartcast.operators.joins import Dimension, lookup
from cartcast.operators.ordering import number_rows, repeat_rows, slice_by_range
from cartcast.schema import DAY_PAIR_KEY, PAIR_KEY
from cartcast.session import materialize, estimate_num_partitions

WHOLE_SHOP = "all"
NO_CATEGORY = "unknown"
SOURCES = ("habit", "taste", "popularity")
WEIGHT_STEPS = 20

# Sum interest as fixed-point integers so that totals are independent of row order and ties are preserved.
POINTS_PER_INTEREST = 1_000_000


@dataclass(frozen=True)
class PreferenceSettings:
    """Shortlist size, lookback window for excluding recent pairs, and model weights.

    `fit_weights` learns the three mixture weights from `fit_days` days of purchases.
    """

    shortlist: int = 10
    lookback: int = 6
    behavior_weights: tuple[int, ...] = (1, 2, 3, 4)
    fit_days: int = 3
    habit: float = 1 / 3
    taste: float = 1 / 3
    popularity: float = 1 / 3


TASTES = PreferenceSettings()


def pair_history(
    log: DataFrame, day: date, settings: PreferenceSettings = TASTES
) -> DataFrame:
    """Aggregate per-pair history for fitting, candidate generation and backtesting in one pass over the log.

    Unprefixed columns describe activity before `day` and whether the pair was purchased on it. Columns prefixed
    with `fit_` do the same for the fitting period, the `fit_days` days before `day`.
    """
    time_day = F.col("time_day")
    daily = (
        valid_events(log)
        .groupBy(DAY_PAIR_KEY)
        .agg(F.min("item_category").alias("item_category"), *behavior_masks())
        .withColumns(mask_counts())
        .filter(time_day <= day)
        .select(
            *DAY_PAIR_KEY,
            "item_category",
            "type_4",
            sum(weighted_counts(settings.behavior_weights)).alias("weight"),
        )
    )

    def build_history_aggs(days: list[date], prefix: str) -> list[Column]:
        is_earlier = time_day < days[0]
        return [
            F.min(F.when(is_earlier, F.col("item_category"))).alias(
                f"{prefix}item_category"
            ),
            F.sum(F.when(is_earlier, F.col("weight"))).alias(f"{prefix}weight"),
            F.bool_or(
                F.when(is_earlier, time_day >= shift_date(days[0], -settings.lookback))
            ).alias(f"{prefix}is_recent"),
            F.bool_or(time_day.isin(days) & (F.col("type_4") > 0)).alias(
                f"{prefix}is_bought"
            ),
        ]

    agg_exprs = [
        *build_history_aggs([day], ""),
        *build_history_aggs(days_before(day, settings.fit_days), "fit_"),
    ]
    return materialize(
        daily.repartition(estimate_num_partitions(log), *PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(*agg_exprs)
    )


def _split_history(history: DataFrame, prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """Return previously seen pairs and cold purchases. Interest is log-scaled so resellers do not dominate."""
    interest = F.log1p(f"{prefix}weight")
    pairs = history.select(
        *PAIR_KEY,
        *[
            F.col(prefix + name).alias(name)
            for name in ("item_category", "is_recent", "is_bought")
        ],
        interest.alias("interest"),
        F.floor(interest * POINTS_PER_INTEREST + 0.5).alias("points"),
    )
    cold_purchases = pairs.filter("is_bought AND is_recent IS NOT TRUE").select(
        *PAIR_KEY, "interest"
    )
    return pairs.filter("is_recent IS NOT NULL").drop("is_bought"), cold_purchases


def _points_to_interest(points: Column) -> Column:
    return points / POINTS_PER_INTEREST


def _item_popularity(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each item's category (`shelf`) and its share of interest `in_category` and `in_shop`."""
    category = F.coalesce(
        F.min("item_category").cast("string"), F.lit(NO_CATEGORY)
    ).alias("shelf")
    catalog_items = dedupe_catalog(catalog).withColumn("is_listed", F.lit(True))
    items = interactions.groupBy("item_id").agg(
        category, F.sum("points").alias("appeal")
    )
    items = materialize(items.join(catalog_items, "item_id", "left"))
    popularity = _points_to_interest(F.col("appeal"))
    total = _points_to_interest(F.sum("appeal"))
    categories = materialize(items.groupBy("shelf").agg(total.alias("category_appeal")))
    shares = {
        "in_category": popularity / F.col("category_appeal"),
        "in_shop": popularity / items.agg(total).scalar(),
    }
    return materialize(
        lookup(items, categories, ["shelf"]).withColumns(shares).drop("category_appeal")
    )


def _user_preferences(pairs: DataFrame, settings: PreferenceSettings) -> DataFrame:
    """Compute affinity (`liking`) per user and shelf, and the rank `depth` needed for a full cold shortlist."""
    points = F.sum("points").alias("points")
    recent_count = F.count_if(F.col("is_recent") & F.col("is_listed"))
    category_totals = materialize(
        pairs.groupBy("user_id", "shelf").agg(points, recent_count.alias("taken"))
    )
    user_interest = _points_to_interest(F.sum("points")).alias("user_interest")
    user_totals = materialize(
        category_totals.groupBy("user_id").agg(
            user_interest, F.sum("taken").alias("taken")
        )
    )
    user_categories = lookup(category_totals, user_totals.drop("taken"), ["user_id"])
    preferences = union_all(
        user_categories.withColumn(
            "liking", _points_to_interest(F.col("points")) / F.col("user_interest")
        ),
        user_totals.withColumns({"shelf": F.lit(WHOLE_SHOP), "liking": F.lit(0.0)}),
    )
    return materialize(
        preferences.withColumn("depth", F.col("taken") + settings.shortlist).drop(
            "points", "taken"
        )
    )


def _rank_items_by_category(items: DataFrame) -> DataFrame:
    order_by = [F.desc("appeal"), "item_id"]
    category_items = items.filter("is_listed").withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(WHOLE_SHOP)))
    )
    sliced = slice_by_range(category_items, ["shelf"], order_by)
    return number_rows(sliced, ["shelf"], order_by, "rank").select(
        "shelf", "rank", "item_id", "in_category", "in_shop"
    )


@dataclass(frozen=True)
class _CandidateSources:
    """Inputs to candidate generation: seen catalogue items (`dormant` or `recent`), preferences and item rankings.

    Nearly all users need only the top `front_ranks` items of a shelf. These are joined separately as `front`,
    which can be broadcast regardless of the size of the long tail in `back`.
    """

    dormant: DataFrame
    recent: DataFrame
    tastes: DataFrame
    front_ranks: int
    front: Dimension
    back: Dimension

    def items_at_rank(self, rows: DataFrame) -> DataFrame:
        is_top_rank = F.col("rank") <= self.front_ranks
        return union_all(
            self.front.join(rows.filter(is_top_rank), "inner"),
            self.back.join(rows.filter(~is_top_rank), "inner"),
        )


def _build_candidate_sources(
    interactions: DataFrame, catalog: DataFrame, settings: PreferenceSettings
) -> _CandidateSources:
    items = _item_popularity(interactions, catalog)
    pairs = materialize(
        lookup(interactions.drop("item_category"), items.drop("appeal"), ["item_id"])
    )
    preferences = _user_preferences(pairs, settings)
    ranked_items = materialize(_rank_items_by_category(items))
    front_ranks = 2 * settings.shortlist
    return _CandidateSources(
        dormant=lookup(
            pairs.filter("is_listed AND NOT is_recent"),
            preferences.drop("depth"),
            ["user_id", "shelf"],
        ),
        recent=pairs.filter("is_listed AND is_recent").select(*PAIR_KEY, "is_recent"),
        tastes=preferences,
        front_ranks=front_ranks,
        front=Dimension.of(
            materialize(ranked_items.filter(F.col("rank") <= front_ranks)),
            ["shelf", "rank"],
        ),
        back=Dimension.of(
            ranked_items.filter(F.col("rank") > front_ranks), ["shelf", "rank"]
        ),
    )


def _probability(
    habit: Column | float, taste: Column | float, popularity: Column | float
) -> Column:
    return (
        habit * F.zeroifnull(F.col("interest") / F.col("user_interest"))
        + taste * F.zeroifnull("liking") * F.col("in_category")
        + popularity * F.col("in_shop")
    )


def fit_weights(
    log: DataFrame,
    catalog: DataFrame,
    day: date,
    settings: PreferenceSettings = TASTES,
    history: DataFrame | None = None,
) -> PreferenceSettings:
    """Return settings with maximum-likelihood mixture weights for cold purchases in the `fit_days` before `day`.

    Purchases are scored using history from before that period, and no data from `day` onward is used. The grid
    search runs in one pass. A pseudocount of one per component keeps weights balanced when there are no purchases.
    Pass the day's `pair_history` as `history` to avoid rescanning the log.
    """
    interactions, cold_purchases = _split_history(
        history or pair_history(log, day, settings), "fit_"
    )
    items = _item_popularity(interactions, catalog)
    purchases = materialize(
        lookup(materialize(cold_purchases), items.filter("is_listed"), ["item_id"])
    )
    buyer_pairs = materialize(
        lookup(interactions, purchases, ["user_id"], "left_semi", few_match=True)
    )
    preferences = _user_preferences(
        lookup(buyer_pairs, items.select("item_id", "shelf", "is_listed"), ["item_id"]),
        settings,
    )
    grid_steps = [
        (a, b, WEIGHT_STEPS - a - b)
        for a in range(1, WEIGHT_STEPS)
        for b in range(1, WEIGHT_STEPS - a)
    ]
    grid = [[step / WEIGHT_STEPS for step in steps] for steps in grid_steps]
    log_likelihoods = dict(
        lookup(purchases, preferences, ["user_id", "shelf"], "left")
        .select("*", F.posexplode(F.lit(grid)).alias("trial", "mix"))
        .groupBy("trial")
        .agg(
            F.sum(F.log(_probability(*[F.col("mix")[i] for i in range(len(SOURCES))])))
        )
        .collect()
    )
    scores = [
        round(log_likelihoods.get(trial, 0) + math.log(math.prod(weights)), 6)
        for trial, weights in enumerate(grid)
    ]
    return replace(settings, **dict(zip(SOURCES, grid[scores.index(max(scores))])))


def _prune_candidates(
    sources: _CandidateSources, settings: PreferenceSettings
) -> DataFrame:
    """Score candidates and prune them using `bar`, a lower bound on each user's k-th best cold item score.

    The bound comes from the user's top k dormant items or from any one shelf down to its `depth`.
    """
    score = _probability(settings.habit, settings.taste, settings.popularity).alias(
        "score"
    )
    top_dormant = materialize(
        _top_k_per_user(sources.dormant.select(*PAIR_KEY, score, "is_recent"), settings)
    )
    preferences = sources.tastes.withColumn("interest", F.lit(None).cast("double"))
    lower_bounds = union_all(
        top_dormant.filter(F.col("place") == settings.shortlist).select(
            "user_id", "score"
        ),
        sources.items_at_rank(preferences.withColumn("rank", F.col("depth"))).select(
            "user_id", score
        ),
    )
    thresholds = materialize(
        lower_bounds.groupBy("user_id").agg(F.max("score").alias("bar"))
    )
    meets_threshold = F.col("bar").isNull() | (score >= F.col("bar"))
    top_items = sources.front.join(
        lookup(preferences, thresholds, ["user_id"], "left").withColumn(
            "rank", F.lit(1)
        ),
        "inner",
    )
    eligible_categories = materialize(
        top_items.filter(meets_threshold).select(*preferences.columns, "bar")
    )
    candidates = sources.items_at_rank(
        repeat_rows(eligible_categories, "depth", "rank")
    ).filter(meets_threshold)
    return union_all(top_dormant.drop("place"), candidates.select(*PAIR_KEY, score))


def _top_k_per_user(scored: DataFrame, settings: PreferenceSettings) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    )
    return scored.withColumn("place", rank).filter(F.col("place") <= settings.shortlist)


def _build_shortlist(
    sources: _CandidateSources, settings: PreferenceSettings
) -> DataFrame:
    # Deduplicate pairs by maximum score: some sources omit mixture terms, so the highest score is the complete one.
    cold_pairs = (
        union_all(_prune_candidates(sources, settings), sources.recent)
        .groupBy(PAIR_KEY)
        .agg(F.max("score").alias("score"), F.bool_or("is_recent").alias("is_recent"))
        .filter(~F.col("is_recent").eqNullSafe(True))
    )
    seen_before = F.col("is_recent").isNotNull().alias("seen_before")
    return _top_k_per_user(cold_pairs, settings).select(
        "user_id", "place", "item_id", "score", seen_before
    )


def cold_pair_candidates(
    log: DataFrame,
    catalog: DataFrame,
    target_day: date,
    settings: PreferenceSettings = TASTES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top k cold catalogue items with their rank (`place`) and `score`.

    The log must have `item_category`. Items outside the catalogue inform preferences but are never recommended.
    `seen_before` distinguishes dormant pairs from unseen ones. See `fit_weights` for `history`.
    """
    interactions, _ = _split_history(history or pair_history(log, target_day, settings))
    return _build_shortlist(
        _build_candidate_sources(interactions, catalog, settings), settings
    )


def backtest_cold_candidates(
    log: DataFrame,
    catalog: DataFrame,
    day: date,
    settings: PreferenceSettings = TASTES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute cumulative hits and recall on a day's cold purchases at each rank (`place`), using earlier history.

    The `model` "tastes" is compared with the non-personalized "popularity" baseline. See `fit_weights` for
    `history`.
    """
    interactions, purchases = _split_history(
        history or pair_history(log, day, settings)
    )
    sources = _build_candidate_sources(interactions, catalog, settings)
    # The popularity baseline only needs the global item ranking.
    global_preferences = sources.tastes.filter(F.col("shelf") == WHOLE_SHOP)
    baseline_sources = replace(
        sources,
        dormant=sources.dormant.limit(0),
        tastes=materialize(global_preferences),
    )
    shortlists = {
        "tastes": _build_shortlist(sources, settings),
        "popularity": _build_shortlist(
            baseline_sources, replace(settings, habit=0.0, taste=0.0, popularity=1.0)
        ),
    }
    candidates = union_all(
        *[
            shortlist.withColumn("model", F.lit(name))
            for name, shortlist in shortlists.items()
        ]
    )
    labels = materialize(
        restrict_to_catalog(
            materialize(purchases.select(*PAIR_KEY, F.lit(1.0).alias("label"))), catalog
        )
    )

    cumulative_window = Window.partitionBy("model").orderBy("place")
    return (
        candidates.join(labels, PAIR_KEY, "left")
        .groupBy("model", "place")
        .agg(F.count("*").alias("proposed"), F.count("label").alias("hits"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("proposed", "hits")}
        )
        .withColumn("cold_purchases", F.lit(labels.count()).cast("bigint"))
        .withColumn("recall", F.try_divide("hits", "cold_purchases"))
    )
