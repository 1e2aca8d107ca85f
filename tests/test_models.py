"""Test models against brute-force results where an exact answer exists, and on held-out accuracy otherwise."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deedbook.models import (
    bookings,
    name_clusters,
    price_index,
    prices,
    queries,
    segments,
    themes,
)
from deedbook.sources.tables import LEDGER, RAW
from tests.support import (
    assert_same_rows,
    make_quarter_columns,
    ledger,
    raw,
    read_parquet,
    record,
    collect_rows,
    run_sql,
    sale,
)


def is_one_edit_apart(first, second):
    shorter, longer = sorted(
        (name.lower().strip(" ") for name in (first, second)), key=len
    )
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_clusters(sales):
    counts_by_group = defaultdict(Counter)
    for row in sales:
        if row["project_name"] is not None:
            counts_by_group[row["micro_market"], row["builder"]][
                row["project_name"]
            ] += 1
    for group_key, units in counts_by_group.items():
        cluster_by_name = {name: {name} for name in units}
        for first, second in itertools.combinations(units, 2):
            if is_one_edit_apart(first, second):
                merged = cluster_by_name[first] | cluster_by_name[second]
                cluster_by_name.update(dict.fromkeys(merged, merged))
        for name, cluster in cluster_by_name.items():
            yield *group_key, name, units[name], min(
                (-units[member], member) for member in cluster
            )[1], len(cluster)


def test_name_clusters_match_brute_force(spark, any_dir):
    expected = list(brute_force_clusters(read_parquet(LEDGER.path(any_dir))))

    assert_same_rows(
        collect_rows(queries.project_name_clusters(spark, any_dir)), expected
    )


def test_market_clusters_match_brute_force(spark, any_dir):
    markets_as_projects = [
        sale(project_name=row["micro_market"])
        for row in read_parquet(LEDGER.path(any_dir))
    ]
    expected = [row[2:] for row in brute_force_clusters(markets_as_projects)]

    assert_same_rows(
        collect_rows(queries.market_name_clusters(spark, any_dir)), expected
    )


def test_name_clusters_merge_long_edit_chains_but_not_transpositions(spark):
    rng = random.Random(0)
    names = ["x" * length for length in range(10, 110)] + [
        "north",
        "norht",
        "\tnorth ",
        "  NORTH",
    ]
    names += ["".join(rng.choices("abÉé🏠 ", k=rng.randrange(9))) for _ in range(300)]
    sales = [sale(project_name=name) for name in names] + [
        sale(project_name="north", micro_market=None)
    ]

    clusters = name_clusters.project_name_clusters(ledger(spark, *sales))

    assert_same_rows(collect_rows(clusters), list(brute_force_clusters(sales)))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_price_index_matches_least_squares_with_project_fixed_effects(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    query = """
        SELECT dense_rank() OVER (ORDER BY micro_market, builder, project_name) AS project,
            date_trunc('quarter', purchase_quarter)::DATE AS quarter, ln(price_per_sqft_l) AS log_price
        FROM property_ledger
        WHERE price_per_sqft_l > 0 AND micro_market || project_name || purchase_quarter IS NOT NULL"""
    sales_pdf = run_sql(folder, query).to_pandas()
    quarter_dummies = pd.get_dummies(sales_pdf.quarter)
    design_matrix = np.hstack(
        [quarter_dummies.iloc[:, 1:], pd.get_dummies(sales_pdf.project)]
    ).astype(float)
    quarter_effects = [
        0,
        *np.linalg.lstsq(design_matrix, sales_pdf.log_price)[0][
            : quarter_dummies.shape[1] - 1
        ],
    ]

    index = sorted(collect_rows(queries.mix_adjusted_price_index(spark, folder)))

    assert [row[:2] for row in index] == list(quarter_dummies.sum().items())
    assert [row[2] for row in index] == pytest.approx(
        100 * np.exp(quarter_effects), rel=1e-9
    )


def test_price_index_is_null_for_disconnected_quarters(spark):
    rows = [("A", 1, 0.1), ("A", 2, 0.2), ("B", 2, 5), ("B", 4, 15), ("C", 3, 1)]
    sales = ledger(
        spark,
        *(
            sale(project_name=n, price_per_sqft_l=p, **make_quarter_columns(2024, q))
            for n, q, p in rows
        ),
    )

    index = [
        row[2]
        for row in sorted(collect_rows(price_index.mix_adjusted_price_index(sales)))
    ]

    assert index == [100, pytest.approx(200), None, pytest.approx(600)]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_odds_ratios_match_newtons_method(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = """
        SELECT booking_flag, 1 AS intercept, amenity_score, connectivity_score, locality_infra_score,
            avg_traffic_time_min, ln(ticket_price_cr) AS log_price, possession_status = 'Launch' AS launch,
            possession_status = 'Under Construction' AS under_construction
        FROM property_ledger WHERE ticket_price_cr > 0"""
    pdf = run_sql(folder, query).to_pandas().dropna().astype(float)
    labels, features, weights = (
        pdf.pop("booking_flag").to_numpy(),
        pdf.to_numpy(),
        np.zeros(8),
    )
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * probs * (1 - probs) @ features, features.T @ (labels - probs)
        )

    actual = collect_rows(queries.booking_drivers(spark, folder))

    assert actual == [
        (term, pytest.approx(math.exp(w), rel=1e-9), len(pdf))
        for term, w in zip(pdf, weights)
    ]


def test_propensity_outperforms_possession_status_baseline(spark, data_dir):
    query = """
        SELECT possession_status, avg(booking_flag) FROM property_ledger
        WHERE purchase_quarter < (SELECT date_trunc('quarter', max(purchase_quarter)) FROM property_ledger)
        GROUP BY ALL"""
    booking_rates = dict(collect_rows(run_sql(data_dir, query)))

    scored = queries.booking_propensity(spark, data_dir).toArrow().to_pandas()

    baseline = scored.possession_status.map(booking_rates)
    assert len(scored) > 1000 and scored.probability.between(0, 1).all()
    assert ((scored.probability - scored.booking_flag) ** 2).mean() < (
        (baseline - scored.booking_flag) ** 2
    ).mean()


def test_propensity_scores_edge_cases_without_label_leakage(spark, odd_dir):
    unseen_sale = sale(
        sales_channel="Drone",
        connectivity_score=math.nan,
        locality_infra_score=math.inf,
    )
    sales = LEDGER.read(spark, odd_dir).union(
        ledger(spark, unseen_sale | make_quarter_columns(2025, 1))
    )
    is_holdout = F.col("purchase_quarter") >= "2025-01-01"
    flipped = sales.withColumn(
        "booking_flag",
        F.when(is_holdout, 1 - sales.booking_flag).otherwise(sales.booking_flag),
    )

    probs = [
        sorted(row.probability for row in bookings.booking_propensity(df).collect())
        for df in (sales, flipped)
    ]

    assert len(probs[0]) == sales.where(is_holdout).count() and all(
        0 < prob < 1 for prob in probs[0]
    )
    assert probs[0] == pytest.approx(probs[1], rel=1e-9)


def test_price_estimates_outperform_market_median_baseline(spark, data_dir):
    pdf = queries.price_estimates(spark, data_dir).toArrow().to_pandas()

    assert (
        len(pdf) == RAW.read(spark, data_dir).count()
        and pdf.estimate_cr.between(0, math.inf, "neither").all()
    )
    priced = pdf[pdf.stated_price_cr > 0]
    median = priced.groupby("micro_market", dropna=False).stated_price_cr.transform(
        "median"
    )
    error, baseline_error = (
        (pred / priced.stated_price_cr - 1).abs().median()
        for pred in (priced.estimate_cr, median)
    )
    assert error < baseline_error / 2


def test_price_estimates_have_no_target_leakage(spark, odd_dir):
    raw_df = RAW.read(spark, odd_dir)
    repriced_df = raw_df.withColumn(
        "ticket_price_cr", F.expr("IF(property_id = 'HOT', '1e300', ticket_price_cr)")
    )

    before, after = (
        sorted(
            row.estimate_cr
            for row in prices.estimate_prices(df).where("property_id = 'HOT'").collect()
        )
        for df in (raw_df, repriced_df)
    )

    assert before == pytest.approx(after, rel=1e-9) and all(
        0 < estimate < math.inf for estimate in before
    )


def test_segments_converge_and_explain_sufficient_variance(spark, data_dir):
    pdf = queries.buyer_segments(spark, data_dir).toArrow().to_pandas()

    features = pdf[
        ["ticket_price_cr", "unit_size_sqft", "amenity_score", "connectivity_score"]
    ].astype(float)
    features.iloc[:, :2] = np.log(features.iloc[:, :2].where(features.iloc[:, :2] > 0))
    assert (features.isna().any(axis=1) == pdf.segment.isna()).all()
    features = features.dropna()
    labels = pdf.segment.dropna().astype(int)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(labels).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum() <= 0.6 * features.size
    )


def test_rare_price_outliers_do_not_form_separate_segment(spark):
    rng = random.Random(0)

    def make_random_sale(price_factor):
        size = rng.uniform(1500, 5000)
        amenity = rng.uniform(4, 10)
        connectivity = rng.uniform(0, 10)
        price = price_factor * rng.uniform(4, 12)
        return sale(
            ticket_price_cr=price,
            unit_size_sqft=size,
            amenity_score=amenity,
            connectivity_score=connectivity,
        )

    inliers = ledger(spark, *(make_random_sale(1) for _ in range(900)))
    inliers = inliers.withColumn("copy", F.expr("explode(sequence(1, 200))")).drop(
        "copy"
    )
    outliers = ledger(spark, *(make_random_sale(100) for _ in range(100)))

    segment_sizes = dict(
        collect_rows(
            segments.buyer_segments(inliers.union(outliers)).groupBy("segment").count()
        )
    )

    assert len(segment_sizes) == 5 and min(segment_sizes.values()) > 10_000


def test_distinct_points_get_separate_segments_when_fewer_than_k(spark):
    sales = ledger(
        spark,
        sale(),
        sale(),
        sale(ticket_price_cr=9),
        sale(connectivity_score=math.inf),
    )

    first, duplicate, distinct, invalid = (
        row.segment for row in segments.buyer_segments(sales).collect()
    )

    assert first == duplicate != distinct and invalid is None


def test_synthetic_themes_are_detected_and_counted_per_builder(spark):
    # Synthetic comments on two topics with disjoint vocabularies.
    commute = [
        f"The {a} is {b}."
        for a in ("road", "metro", "flyover")
        for b in ("slow", "jammed", "far")
    ]
    money = [
        f"{a} seems {b}!"
        for a in ("Price", "Loan", "Deposit")
        for b in ("steep", "fair", "low")
    ]
    sales = [sale(builder="Roads", buyer_comments=comment) for comment in commute]
    sales += [
        sale(builder="Mixed", buyer_comments=comment)
        for comment in [*money, f"{money[0]} {commute[0]}"]
    ]
    sales += [
        sale(builder="Mixed", buyer_comments=comment)
        for comment in ["Call again", "No Comment", " - "] * 9
    ]

    result = themes.comment_themes(ledger(spark, *sales), ["builder"]).collect()

    def get_topic(theme):
        return "money" if "loan" in theme else "commute" if "metro" in theme else theme

    assert sorted(
        (row.member, get_topic(row.theme), row.comments, row.share_pct)
        for row in result
    ) == [
        ("Mixed", themes.NO_THEME, 9, 45.0),
        ("Mixed", "commute", 1, 5.0),
        ("Mixed", "money", 10, 50.0),
        ("Roads", "commute", 9, 100.0),
    ]


@pytest.mark.parametrize("copies", [0, 1, 20])
def test_models_handle_empty_or_constant_training_data(spark, copies):
    history = [
        sale(booking_flag=i % 2, **make_quarter_columns(2023, 1))
        for i in range(copies - 1)
    ]
    sales = ledger(spark, *history, *[sale()][:copies])
    raw_df = raw(spark, *(record(property_id=str(i)) for i in range(copies)))

    assert [row.rows_used for row in bookings.booking_drivers(sales).collect()] == [
        copies
    ] * 8
    assert [
        0 <= row.probability <= 1
        for row in bookings.booking_propensity(sales).collect()
    ] == [True][:copies]
    assert [row.segment for row in segments.buyer_segments(sales).collect()] == [
        0
    ] * copies
    assert [
        row.estimate_cr > 0 for row in prices.estimate_prices(raw_df).collect()
    ] == [True] * copies
    assert {row.theme for row in themes.comment_themes(sales).collect()} <= {
        themes.NO_THEME
    }
    assert price_index.mix_adjusted_price_index(sales).count() == min(copies, 2)


def test_theme_count_is_not_capped(spark):
    rng = random.Random(0)
    # Synthetic themes of ten words each, plus two common words shared by all themes.
    vocabs = [
        ["".join(rng.choices("bcdfghklmnp", k=9)) for _ in range(10)]
        for _ in range(150)
    ]
    comments = [
        [*rng.sample(vocab, 4), rng.choice(["flat", "visit"])]
        for vocab in vocabs
        for _ in range(30)
    ]
    sales = ledger(spark, *(sale(buyer_comments=" ".join(words)) for words in comments))

    result = themes.comment_themes(sales, ["builder"]).collect()

    assert [row.comments for row in result] == [30] * 150 and themes.NO_THEME not in {
        row.theme for row in result
    }


def test_word_cooccurrence_ignores_distance_within_sentence(spark):
    rng = random.Random(0)

    def generate_words(count):
        return ["".join(rng.choices("bcdfghklmnp", k=9)) for _ in range(count)]

    # Synthetic comments without punctuation, where each theme word is followed by 40 unique filler words.
    vocabs = [generate_words(4) for _ in range(5)]
    comments = [
        [word for term in vocab for word in (term, *generate_words(40))]
        for vocab in vocabs
        for _ in range(6)
    ]
    sales = ledger(
        spark, *(sale(buyer_comments=" ".join(comment)) for comment in comments)
    )

    result = themes.comment_themes(sales, ["builder"]).collect()

    assert {frozenset(row.theme.split(", ")): row.comments for row in result} == {
        frozenset(vocab): 6 for vocab in vocabs
    }


def test_price_estimates_distinguish_thousands_of_markets(spark):
    markets = [
        {"micro_market": f"M{i}", "ticket_price_cr": str(2 + i / 200)}
        for i in range(4000)
    ]
    rows = [
        record(property_id=str(i), **market) for i, market in enumerate(markets * 20)
    ]

    estimates = prices.estimate_prices(raw(spark, *rows)).toArrow().to_pandas()

    assert estimates.estimate_cr.nunique() >= 4000
    assert (estimates.estimate_cr / estimates.stated_price_cr - 1).abs().quantile(
        0.99
    ) < 0.05


def test_propensity_weights_small_markets_by_sample_size(spark):
    history = [("keen", 1)] * 200 + [("slightly keen", 1)] * 20 + [("cool", 0)] * 220
    history += [(f"other {i}", i % 2) for i in range(2000)]
    sales = [
        sale(micro_market=market, booking_flag=flag, **make_quarter_columns(2023, 1))
        for market, flag in history
    ]
    sales += [
        sale(micro_market=market)
        for market in ("keen", "slightly keen", "unseen", "cool")
    ]

    scored = (
        bookings.booking_propensity(ledger(spark, *sales))
        .orderBy("probability")
        .collect()
    )

    assert [row.micro_market for row in scored] == [
        "cool",
        "unseen",
        "slightly keen",
        "keen",
    ]
    assert len({row.probability for row in scored}) == 4


def test_price_index_handles_thousands_of_quarters_from_mistyped_years(spark):
    def make_sale(project, period, scale):
        price = scale * (1 + period % 7) / 10
        return sale(
            project_name=project,
            price_per_sqft_l=price,
            **make_quarter_columns(1600 + period // 4, period % 4 + 1),
        )

    chain = [
        make_sale(f"link {i}", i + offset, 1 + i % 3)
        for i in range(2000)
        for offset in (0, 1)
    ]
    sales = ledger(
        spark,
        *chain,
        *(make_sale("everywhere", i, 5) for i in range(2000, 5000)),
        make_sale("apart", 5000, 1),
    )

    index = [
        row[2]
        for row in sorted(collect_rows(price_index.mix_adjusted_price_index(sales)))
    ]

    assert (
        index[:-1] == pytest.approx([100 * (1 + i % 7) for i in range(5000)], rel=1e-6)
        and index[-1] is None
    )
