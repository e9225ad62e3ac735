"""Ready-to-run jobs: each reads the extracts of one delivery folder and returns a DataFrame.

Every function here takes ``(spark, folder)``; ``folder`` holds the delivered
extracts (``points_ledger.parquet`` and so on).  Jobs that persist results
write under the shared folder named by ``spark.checkpoint.dir`` unless an
output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans import (
    activity, approx, brands, cohort, funnel, ledger, members, merchants, points, reports, rules, upserts, wide_view,
)
from tallyloom.recommenders import evaluation, factorization, matrix, neighbors, popular, recommend, splits
from tallyloom.runtime import materialize, output_dir
from tallyloom.sources import files, loaders
from tallyloom.sources.extracts import ACTIVITY_FLAGS, ENROLLMENT_FLAGS, Extracts

MERCHANT_RATING_SCHEMA = "member_id string, merchant string, rating double, user int, item int"


def _x(spark: SparkSession, folder: str) -> Extracts:
    return Extracts(spark, folder)


def _active(x: Extracts) -> DataFrame:
    return cohort.active_members(x.balance, x.enrollment, x.attributes, x.activity)


def _partner_visits(x: Extracts) -> DataFrame:
    tx = brands.partner_transactions(
        x.ledger, _active(x), brands.first_location_per_code(x.locations)
    )
    return brands.partner_visits(tx)


def _brand_ratings(x: Extracts) -> DataFrame:
    visits = _partner_visits(x)
    return brands.brand_ratings(
        brands.member_brand_counts(visits), brands.eligible_members(visits)
    )


# -- cohort ---------------------------------------------------------------


def member_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Balance, enrolment and attributes joined per member; repeated keys multiply rows."""
    x = _x(spark, folder)
    return cohort.member_profile(x.balance, x.enrollment, x.attributes)


def latest_activity_month(spark: SparkSession, folder: str) -> DataFrame:
    """The table-wide latest activity month with its row and member counts."""
    return cohort.latest_activity_month(_x(spark, folder).activity)


def member_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Member profiles joined to their activity flags in the table-wide latest month."""
    x = _x(spark, folder)
    return cohort.member_snapshot(
        cohort.member_profile(x.balance, x.enrollment, x.attributes), x.activity
    )


def active_members(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis cohort: members with latest-month activity in all three member extracts."""
    return _active(_x(spark, folder))


# -- partner-brand branch -------------------------------------------------


def first_location_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """One partner location per code: the first delivered row."""
    return brands.first_location_per_code(_x(spark, folder).locations)


def partner_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Active members' ledger rows at a known partner location, with its brand."""
    x = _x(spark, folder)
    return brands.partner_transactions(
        x.ledger, _active(x), brands.first_location_per_code(x.locations)
    )


def partner_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct positive partner-earn visits of active members, nulls dropped."""
    return _partner_visits(_x(spark, folder))


def eligible_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members with at least three partner visits over at least three brands."""
    return brands.eligible_members(_partner_visits(_x(spark, folder)))


def member_brand_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Partner visits per member and brand."""
    return brands.member_brand_counts(_partner_visits(_x(spark, folder)))


def brand_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Visit-share rating per eligible member and brand, with dense user and item ids."""
    return _brand_ratings(_x(spark, folder))


def rating_id_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The member-to-user and brand-to-item id maps behind the brand ratings."""
    return brands.rating_id_maps(_brand_ratings(_x(spark, folder)))


def brand_rating_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rating count, rating sum and whether it is ten within rounding."""
    return brands.rating_sums(_brand_ratings(_x(spark, folder)))


# -- ledger hygiene and loaders ------------------------------------------


def _ledger_tables(spark: SparkSession, folder: str, out_dir: str | None, name: str) -> str:
    out = out_dir or output_dir(spark, name, folder)
    ledger.write_ledger_tables(_x(spark, folder).ledger, out)
    return out


def load_points_ledger(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the ledger, write the ledger and quarantine tables, return the ledger table."""
    return ledger.read_ledger_table(spark, _ledger_tables(spark, folder, out_dir, "load_points_ledger"))


def ledger_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the ledger, write both tables, return the quarantine."""
    return ledger.read_quarantine_table(spark, _ledger_tables(spark, folder, out_dir, "ledger_quarantine"))


def ledger_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger with re-deliveries removed and double postings collapsed to the earliest id."""
    return ledger.ledger_dedup(_x(spark, folder).ledger)


def load_account_balance(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-row-per-member balance table and return it."""
    out = out_dir or output_dir(spark, "account_balance", folder)
    loaders.load_account_balance(_x(spark, folder).balance).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrolment row with boolean card flags and an unreadable-flag count."""
    return loaders.load_enrollment(_x(spark, folder).raw("enrollment"))


def enrollment_flag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable flag values per card-flag column of the enrolment extract."""
    return loaders.flag_report(_x(spark, folder).raw("enrollment"), ENROLLMENT_FLAGS)


def load_member_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """One attribute row per member with boolean flags."""
    return loaders.load_member_attributes(_x(spark, folder).raw("member_attributes"))


def load_quality_activity(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the activity table partitioned by month and return it."""
    out = out_dir or output_dir(spark, "quality_activity", folder)
    loaders.write_quality_activity(
        loaders.load_quality_activity(_x(spark, folder).raw("quality_activity")), out
    )
    return spark.read.parquet(out).select(
        "member_id", F.col("activity_month").cast("int"), *ACTIVITY_FLAGS
    )


def load_customer_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile row with the language code trimmed and upper-cased."""
    return loaders.load_customer_detail(_x(spark, folder).detail)


def load_proxy_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every partner location row in delivery order."""
    return loaders.load_proxy_locations(_x(spark, folder).locations)


def load_merchant_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant rules in application order, with whether each pattern compiles."""
    return loaders.load_merchant_rules(_x(spark, folder).rules)


def extract_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Registers every extract as a view; reports rows, width and first-column nulls."""
    return loaders.extract_catalog(spark, folder)


# -- merchant branch -----------------------------------------------------


def _earn(x: Extracts) -> DataFrame:
    return merchants.earn_transactions(x.ledger, _active(x))


def _merchant_map(x: Extracts) -> DataFrame:
    maps_dir = output_dir(x.spark, "merchant_maps", x.folder)
    return materialize(upserts.kept_merchant_map(x.spark, x.ledger, x.rules, maps_dir))


def _top_tx(x: Extracts, top_n: int = merchants.TOP_N) -> DataFrame:
    earn, mmap = _earn(x), _merchant_map(x)
    top = materialize(merchants.top_merchants(earn, mmap, top_n))
    return merchants.top_merchant_transactions(earn, mmap, top)


def _labelled(x: Extracts) -> DataFrame:
    return merchants.label_merchants(_top_tx(x), brands.first_location_per_code(x.locations))


def _merchant_ratings(x: Extracts) -> DataFrame:
    labelled = materialize(_labelled(x))
    band = merchants.activity_band(labelled)
    counts = merchants.member_merchant_counts(merchants.band_transactions(labelled, band))
    return merchants.merchant_ratings(counts, band)


def earn_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Active members' direct or partner earn postings with positive points."""
    return _earn(_x(spark, folder))


def normalize_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical merchant text for every distinct raw description (map kept for reuse)."""
    return _merchant_map(_x(spark, folder))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The 150 most frequent cleaned descriptions among earn postings."""
    x = _x(spark, folder)
    return merchants.top_merchants(_earn(x), _merchant_map(x))


def top_merchant_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Earn postings whose cleaned description is among the top 150."""
    return _top_tx(_x(spark, folder))


def label_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Top-merchant postings labelled with their brand, generic partner prefix removed."""
    return _labelled(_x(spark, folder))


def activity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Members with 100 to 200 labelled postings, counted before deduplication."""
    return merchants.activity_band(_labelled(_x(spark, folder)))


def band_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled postings of band members with their band count."""
    labelled = materialize(_labelled(_x(spark, folder)))
    return merchants.band_transactions(labelled, merchants.activity_band(labelled))


def member_merchant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visits per band member and merchant label, at least three."""
    labelled = materialize(_labelled(_x(spark, folder)))
    band = merchants.activity_band(labelled)
    return merchants.member_merchant_counts(merchants.band_transactions(labelled, band))


def merchant_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Visit-share rating per band member and merchant, with dense ids."""
    return _merchant_ratings(_x(spark, folder))


def transaction_range_study(spark: SparkSession, folder: str) -> DataFrame:
    """Members and merchant ratings at every number of labelled postings, to choose the activity band by."""
    return merchants.transaction_range_study(materialize(_labelled(_x(spark, folder))))


def merchant_ratings_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the merchant ratings as headed CSV and return the rows read back."""
    out = out_dir or output_dir(spark, "merchant_ratings_csv", folder)
    files.write_csv(_merchant_ratings(_x(spark, folder)), out)
    return files.read_csv(spark, out, MERCHANT_RATING_SCHEMA)


def merchant_rating_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: raw extracts -> merchant ratings, exported as a headed CSV folder."""
    return merchant_ratings_export(spark, folder, out_dir or output_dir(spark, "merchant_rating_job", folder))


# -- end-to-end brand job and exports ------------------------------------


def brand_rating_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: raw extracts -> brand ratings, written as a parquet table (replaced on rerun)."""
    out = out_dir or output_dir(spark, "brand_rating_job", folder)
    _brand_ratings(_x(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def brand_ratings_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the brand ratings as space-separated triplets; return them read back by position."""
    out = out_dir or output_dir(spark, "brand_ratings_triplets", folder)
    files.write_triplets(_brand_ratings(_x(spark, folder)), out)
    return files.read_triplets(spark, out).where(~F.col("_rejected")).drop("_rejected")


# -- wide view and funnel ------------------------------------------------

WIDE_VIEW_EXTRACTS = ["member_attributes", "enrollment", "customer_detail", "points_ledger", "proxy_locations"]


def _wide(spark: SparkSession, folder: str, dedupe: bool) -> DataFrame:
    x = _x(spark, folder)
    for name in WIDE_VIEW_EXTRACTS:
        x.raw(name).createOrReplaceTempView(name)
    return wide_view.member_wide_view(
        x.attributes, x.enrollment, x.detail, x.ledger, x.locations, dedupe_locations=dedupe
    )


def member_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Marketable card holders x postings x locations, locations not deduplicated."""
    return _wide(spark, folder, dedupe=False)


def member_wide_view_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The wide member view with one location row per code."""
    return _wide(spark, folder, dedupe=True)


def cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct members at each stage of both rating branches."""
    x = _x(spark, folder)
    profile = cohort.member_profile(x.balance, x.enrollment, x.attributes)
    active = materialize(_active(x))
    labelled = materialize(_labelled(x))
    band = merchants.activity_band(labelled)
    m_counts = merchants.member_merchant_counts(merchants.band_transactions(labelled, band))
    partner_tx = brands.partner_transactions(
        x.ledger, active, brands.first_location_per_code(x.locations)
    )
    visits = materialize(brands.partner_visits(partner_tx))
    eligible = brands.eligible_members(visits)
    stages = {
        "profile": profile,
        "snapshot": cohort.member_snapshot(profile, x.activity),
        "active": active,
        "earn_rows": merchants.earn_transactions(x.ledger, active),
        "band_members": band,
        # Dense ids never change row or member counts, so the rating stages
        # are counted before ids are attached.
        "merchant_ratings": m_counts.where(F.col("merchant").isNotNull()).join(band.select("member_id"), "member_id"),
        "partner_rows": partner_tx,
        "visits": visits,
        "eligible": eligible,
        "brand_ratings": brands.brand_shares(brands.member_brand_counts(visits), eligible),
    }
    return funnel.cohort_funnel(stages)


# -- recommenders --------------------------------------------------------


def _rated(x: Extracts) -> DataFrame:
    return x.derived("brand_ratings", lambda: materialize(_brand_ratings(x)))


def _matrix(x: Extracts) -> DataFrame:
    return x.derived("rating_matrix", lambda: materialize(matrix.rating_matrix(_rated(x).select("user", "item", "rating"))))


def _tuning_dir(x: Extracts) -> str:
    """Where the tuned settings of this delivery's factor models are kept."""
    return output_dir(x.spark, "mf_tuning", x.folder)


def _user_split(x: Extracts) -> DataFrame:
    return x.derived("user_split", lambda: materialize(splits.user_holdout_split(_matrix(x))))


def _row_split(x: Extracts) -> DataFrame:
    return splits.row_holdout_split(_matrix(x))


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One cell per user and item of the brand ratings; repeated cells sum."""
    return _matrix(_x(spark, folder))


def rating_matrix_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users, items, stored cells, density and mean rating of the matrix."""
    return matrix.matrix_summary(_matrix(_x(spark, folder)))


def center_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean rating and every rating minus it."""
    return matrix.center_ratings(_matrix(_x(spark, folder)))


def user_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded user split: train users, and one hidden rating per test user."""
    return _user_split(_x(spark, folder))


def row_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded row hold-out of round(0.2 x users) x 5 test rows."""
    return _row_split(_x(spark, folder))


def popular_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity offsets per item from the training users."""
    s = _user_split(_x(spark, folder))
    return popular.popular_fit(s.where(F.col("split") == "train"))


def popular_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity predictions for each test user's hidden rating."""
    return popular.popular_predict(_user_split(_x(spark, folder)))


def unrated_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity predictions for every unrated user and item, fitted on all ratings."""
    return popular.unrated_predictions(_matrix(_x(spark, folder)))


def prediction_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity predictions for users 1..9 by items 1..9, rated cells empty."""
    return popular.display_grid(_matrix(_x(spark, folder)), 9, 9)


def _similarity(spark: SparkSession, folder: str, method: str) -> DataFrame:
    return neighbors.user_similarity(_user_split(_x(spark, folder)), method)


def user_similarity_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of centred ratings, test users against training users."""
    return _similarity(spark, folder, "cosine")


def user_similarity_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of rated-item sets, test users against training users."""
    return _similarity(spark, folder, "jaccard")


def user_similarity_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation over at least two co-rated items."""
    return _similarity(spark, folder, "pearson")


def nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each test user's 50 most similar training users for all three measures."""
    query, train = neighbors.query_and_candidates(_user_split(_x(spark, folder)))
    return neighbors.nearest_users(query, train, neighbors.METHODS, nn=50)


def _ubcf(spark: SparkSession, folder: str, method: str) -> DataFrame:
    return neighbors.ubcf_predict(_user_split(_x(spark, folder)), method, nn=50)


def ubcf_predict_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """User-based predictions from cosine neighbours for hidden ratings."""
    return _ubcf(spark, folder, "cosine")


def ubcf_predict_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """User-based predictions from Jaccard neighbours for hidden ratings."""
    return _ubcf(spark, folder, "jaccard")


def ubcf_predict_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """User-based predictions from Pearson neighbours for hidden ratings."""
    return _ubcf(spark, folder, "pearson")


def _truth(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "unknown")


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity model error on the hidden ratings: RMSE, MSE, MAE and coverage."""
    s = _user_split(_x(spark, folder))
    return evaluation.prediction_accuracy(popular.popular_predict(s), _truth(s))


def _ubcf_accuracy(s: DataFrame) -> DataFrame:
    preds = materialize(neighbors.ubcf_all_methods(s, nn=50))
    per_method = {m: preds.where(F.col("method") == m) for m in neighbors.METHODS}
    return evaluation.accuracy_by_method(per_method, _truth(s))


def ubcf_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """User-based model error for each similarity measure."""
    return _ubcf_accuracy(_user_split(_x(spark, folder)))


def ubcf_prediction_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson user-based predictions for users 1..10 by items 1..9, fitted on all ratings."""
    return neighbors.ubcf_grid(_matrix(_x(spark, folder)), n_users=10, n_items=9, method="pearson", nn=50)


# -- matrix factorisation ------------------------------------------------


def _mf_train_rows(x: Extracts) -> DataFrame:
    return materialize(_row_split(x)).where(F.col("split") == "train").select("user", "item", "rating")


def mf_tune(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated ALS error for each rank and L2 setting on the row hold-out's training rows."""
    x = _x(spark, folder)
    return factorization.kept_tuning(_mf_train_rows(x), _tuning_dir(x))


def _mf_model(x: Extracts):
    train = _mf_train_rows(x)
    rank, reg = factorization.best_setting(factorization.kept_tuning(train, _tuning_dir(x)))
    return factorization.mf_fit(train, rank, reg), train, (rank, reg)


def mf_train(spark: SparkSession, folder: str) -> DataFrame:
    """ALS factors for every user and item seen in training, with the best setting."""
    model, _, _ = _mf_model(_x(spark, folder))
    return materialize(factorization.factor_table(model))


def _mf_predictions(x: Extracts) -> DataFrame:
    split = materialize(_row_split(x))
    train = split.where(F.col("split") == "train").select("user", "item", "rating")
    rank, reg = factorization.best_setting(factorization.kept_tuning(train, _tuning_dir(x)))
    factors = materialize(factorization.factor_table(factorization.mf_fit(train, rank, reg)))
    return factorization.mf_predict(factors, split.where(F.col("split") == "test"))


def mf_predict(spark: SparkSession, folder: str) -> DataFrame:
    """ALS scores of the held-out pairs; cold ids get no score."""
    return _mf_predictions(_x(spark, folder))


def prediction_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write test-pair predictions with their keys; return them read back."""
    out = out_dir or output_dir(spark, "mf_predictions", folder)
    files.write_predictions(_mf_predictions(_x(spark, folder)), out)
    return files.read_predictions(spark, out).where(~F.col("_rejected")).drop("_rejected")


def _export_holdout(x: Extracts, out_dir: str) -> DataFrame:
    split = materialize(_row_split(x))
    for name in ("train", "test"):
        files.write_triplets(split.where(F.col("split") == name), f"{out_dir}/{name}")
    return split


def holdout_triplet_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the row hold-out as train and test triplet folders; report lines and rating sums."""
    out = out_dir or output_dir(spark, "holdout_triplet_export", folder)
    _export_holdout(_x(spark, folder), out)
    return triplet_summary(spark, out)


def _read_holdout(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [
        files.read_triplets(spark, f"{out_dir}/{name}").withColumn("split", F.lit(name))
        for name in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])


def triplet_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines and rating sums per split folder of written hold-out triplets."""
    return (
        _read_holdout(spark, out_dir)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("rating").alias("ratings_sum"))
    )


def triplet_import(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the hold-out triplet folders, then read them back by position into typed rows."""
    out = out_dir or output_dir(spark, "triplet_import", folder)
    _export_holdout(_x(spark, folder), out)
    return _read_holdout(spark, out).where(~F.col("_rejected")).drop("_rejected")


def triplet_rejected_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the hold-out triplet folders, then count the lines rejected when reading them back."""
    out = out_dir or output_dir(spark, "triplet_rejected_lines", folder)
    _export_holdout(_x(spark, folder), out)
    return triplet_rejects(spark, out)


def triplet_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected line count per split folder."""
    return (
        _read_holdout(spark, out_dir)
        .groupBy("split")
        .agg(F.count(F.when(F.col("_rejected"), 1)).alias("rejected"))
    )


def mf_holdout_evaluation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Row hold-out, triplet files, tuning, training, keyed scoring and error, in one run."""
    out = out_dir or output_dir(spark, "mf_holdout_evaluation", folder)
    x = _x(spark, folder)
    _export_holdout(x, f"{out}/triplets")
    rows = _read_holdout(spark, f"{out}/triplets").where(~F.col("_rejected"))
    train = materialize(rows.where(F.col("split") == "train").select("user", "item", "rating"))
    test = rows.where(F.col("split") == "test").select("user", "item", "rating")
    tuning = materialize(factorization.kept_tuning(train, _tuning_dir(x)))
    tuning.write.mode("overwrite").parquet(f"{out}/tuning")
    rank, reg = factorization.best_setting(tuning)
    factors = materialize(factorization.factor_table(factorization.mf_fit(train, rank, reg)))
    files.write_predictions(factorization.mf_predict(factors, test), f"{out}/predictions")
    preds = files.read_predictions(spark, f"{out}/predictions").where(~F.col("_rejected"))
    mean = train.agg(F.avg("rating")).first()[0]
    scored = test.join(preds.select("user", "item", "prediction"), ["user", "item"], "left")
    err = F.col("prediction") - F.col("rating")
    # The baseline is scored on the same pairs as the model.
    base = F.when(F.col("prediction").isNotNull(), F.lit(mean) - F.col("rating"))
    return scored.agg(
        F.lit(train.count()).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count("prediction").alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def _mf_user_split_predictions(x: Extracts, s: DataFrame) -> DataFrame:
    fit_rows = materialize(s.where(F.col("split").isin("train", "known")).select("user", "item", "rating"))
    factors, means, offsets = factorization.baseline_mf_fit(fit_rows, kept_dir=_tuning_dir(x))
    return factorization.baseline_mf_predict(materialize(factors), means, offsets, _truth(s))


def mf_user_split_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline-plus-factors error on the shared user split."""
    x = _x(spark, folder)
    s = _user_split(x)
    return evaluation.prediction_accuracy(_mf_user_split_predictions(x, s), _truth(s))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """One accuracy row per model on the shared user split."""
    return _comparison(_x(spark, folder))


def _model_predictions(x: Extracts) -> dict[str, DataFrame]:
    """Every model's predictions of the hidden ratings of the shared user split."""
    s = _user_split(x)
    ubcf = materialize(neighbors.ubcf_all_methods(s, nn=50))
    per_model = {"popular": popular.popular_predict(s)}
    for m in neighbors.METHODS:
        per_model[f"ubcf_{m}"] = ubcf.where(F.col("method") == m)
    per_model["mf"] = _mf_user_split_predictions(x, s)
    return per_model


def _comparison(x: Extracts) -> DataFrame:
    acc = evaluation.accuracy_by_method(_model_predictions(x), _truth(_user_split(x)))
    return acc.select(
        F.col("method").alias("model"), "rmse", "mse", "mae", "n_scored", "coverage"
    )


def error_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's error for members with at least so many partner visits."""
    x = _x(spark, folder)
    s = _user_split(x)
    visits = (
        brands.eligible_members(_partner_visits(x)).join(_rated(x).select("member_id", "user").distinct(), "member_id")
        .select("user", F.col("tot").alias("visits"))
    )
    means = matrix.user_means(s.where(F.col("split") == "known"))
    truth = materialize(_truth(s).join(means, "user", "left").join(visits, "user").select("user", "item", "rating", "user_mean", "visits"))
    return evaluation.error_by_activity(_model_predictions(x), truth)


# -- recommendations ------------------------------------------------------

RECOMMENDATION = "member_id string, pos int, brand_code string, prediction double, model string"


def top_n_recommendations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each member's five best unrated brands by the model with the least hold-out error, as a table."""
    out = out_dir or output_dir(spark, "top_n_recommendations", folder)
    x = _x(spark, folder)
    best = _comparison(x).where("rmse is not null").orderBy("rmse", "model").first()
    # Without a scored rating, all models are as good.
    model = best["model"] if best else "popular"
    rated = _rated(x)
    found = recommend.recommend(_matrix(x), model, kept_dir=_tuning_dir(x))
    named = (
        found.join(rated.select("user", "member_id").distinct(), "user")
        .join(rated.select("item", "brand_code").distinct(), "item")
        .select("member_id", "pos", "brand_code", "prediction", F.lit(model).alias("model"))
    )
    named.write.mode("overwrite").parquet(out)
    return spark.read.schema(RECOMMENDATION).parquet(out)


BACKTEST_DATE = "2025-01-01 00:00:00"


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations from visits before the date against the brands that members first visited later."""
    x = _x(spark, folder)
    visits = materialize(_partner_visits(x))
    is_past = F.col("point_ts") < F.lit(BACKTEST_DATE).cast("timestamp_ntz")
    past = visits.where(is_past)
    rated = materialize(brands.brand_ratings(brands.member_brand_counts(past), brands.eligible_members(past)))
    later = visits.where(~is_past).select("member_id", "brand_code").distinct()
    new_items = materialize(
        later.join(rated.select("member_id", "user").distinct(), "member_id")
        .join(rated.select("brand_code", "item").distinct(), "brand_code")
        .join(rated.select("user", "item"), ["user", "item"], "left_anti")
        .select("user", "item")
    )
    return recommend.backtest(rated.select("user", "item", "rating"), new_items, kept_dir=_tuning_dir(x))


# -- reports --------------------------------------------------------------


def brand_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, points, members, new and returning members per brand and month."""
    return reports.brand_monthly_report(_partner_visits(_x(spark, folder)))


def brand_affinity_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Members shared by each pair of brands, against what independent visits would give."""
    return reports.brand_affinity_lift(materialize(_partner_visits(_x(spark, folder)).select("member_id", "brand_code").distinct()))


def member_activity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's active months and longest unbroken run of them."""
    return activity.member_activity_history(_x(spark, folder).activity)


def activity_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The chance that each member is active in the latest month, from what was known before it, as a table."""
    out = out_dir or output_dir(spark, "activity_forecast", folder)
    x = _x(spark, folder)
    activity.activity_forecast(x.activity, x.ledger).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def activity_forecast_error(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Error of the activity forecast beside that of giving everyone the same chance."""
    out = out_dir or output_dir(spark, "activity_forecast_error", folder)
    return activity.forecast_error(activity_forecast(spark, folder, out), _x(spark, folder).activity)


def merchant_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant text rule what it changes, to find dead and harmful ones."""
    x = _x(spark, folder)
    return rules.merchant_rule_coverage(x.ledger, x.rules)


def merchant_rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned merchant texts that are nearly the same, to find missing rules."""
    x = _x(spark, folder)
    return rules.merchant_rule_candidates(x.ledger, _merchant_map(x))


def location_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Location codes delivered with several brands, and the postings they touch."""
    x = _x(spark, folder)
    return brands.location_code_conflicts(x.locations, x.ledger)


# -- members and points ---------------------------------------------------


def member_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row of features per active member, as a table."""
    out = out_dir or output_dir(spark, "member_features", folder)
    x = _x(spark, folder)
    active = materialize(_active(x))
    visits = brands.partner_visits(brands.partner_transactions(x.ledger, active, brands.first_location_per_code(x.locations)))
    found = members.member_features(active, loaders.load_account_balance(x.balance), x.ledger, visits, x.activity)
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def campaign_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whom the next campaign writes to, in which language and about which brand, as a table."""
    out = out_dir or output_dir(spark, "campaign_list", folder)
    x = _x(spark, folder)
    best = top_n_recommendations(spark, folder, f"{out}/recommendations").where("pos = 1")
    visits = materialize(_partner_visits(x).select("member_id", "brand_code").distinct())
    detail = loaders.load_customer_detail(x.detail)
    members.campaign_list(_active(x), x.attributes, x.enrollment, detail, visits, best).write.mode("overwrite").parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")


def enrollment_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each enrolment month's members who are active in every later month."""
    x = _x(spark, folder)
    return members.enrollment_retention(x.enrollment, x.activity)


def member_statements(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Monthly points statement of every member, as a table."""
    out = out_dir or output_dir(spark, "member_statements", folder)
    x = _x(spark, folder)
    found = points.member_statements(ledger.valid_postings(x.ledger), loaders.load_account_balance(x.balance))
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def points_liability(spark: SparkSession, folder: str) -> DataFrame:
    """Points that members still hold, by the month they were earned in."""
    x = _x(spark, folder)
    return points.points_liability(ledger.valid_postings(x.ledger), loaders.load_account_balance(x.balance))


def ledger_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Postings by month of recording and how late they were."""
    return points.ledger_late_events(ledger.valid_postings(_x(spark, folder).ledger))


# -- incremental maintenance ----------------------------------------------

UPSERT_CUTOFF = "2025-01-01 00:00:00"


def brand_ratings_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Initial ratings table from postings before the cutoff, then a merge of the later ones."""
    out = out_dir or output_dir(spark, "brand_ratings_upsert", folder)
    x = _x(spark, folder)
    active = materialize(_active(x))
    first = materialize(brands.first_location_per_code(x.locations))
    table, _ = upserts.brand_ratings_upsert(spark, x.ledger, active, first, UPSERT_CUTOFF, out)
    return table


def brand_ratings_upsert_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rows inserted, updated and deleted by the merge of postings after the cutoff."""
    out = out_dir or output_dir(spark, "brand_ratings_upsert_report", folder)
    x = _x(spark, folder)
    active = materialize(_active(x))
    first = materialize(brands.first_location_per_code(x.locations))
    _, report = upserts.brand_ratings_upsert(spark, x.ledger, active, first, UPSERT_CUTOFF, out)
    return report


def merchant_map_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Persistent merchant map: built before the cutoff, extended with later descriptions."""
    out = out_dir or output_dir(spark, "merchant_map", folder)
    x = _x(spark, folder)
    table, _ = upserts.merchant_map_upsert(spark, x.ledger, x.rules, UPSERT_CUTOFF, out)
    return table


# -- approximate screens --------------------------------------------------


def approx_brand_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visiting members and exact visits per brand."""
    return approx.approx_brand_reach(_partner_visits(_x(spark, folder)))


def approx_member_brand_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Eligibility screen with estimated distinct brands per member."""
    return approx.approx_member_brand_spread(_partner_visits(_x(spark, folder)))


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 150 most frequent cleaned descriptions in one pass."""
    x = _x(spark, folder)
    return approx.approx_top_merchants(_earn(x), x.rules)


def approx_nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in LSH neighbours of test users among training users."""
    query, train = neighbors.query_and_candidates(_user_split(_x(spark, folder)))
    return approx.approx_nearest_users(query, train, nn=50)
