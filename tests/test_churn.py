"""Test the churn models against a NumPy reference model fitted on the same rows."""

import math
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tallymill.plans.churn import queries, sql
from tallymill.plans.churn.accounts import (
    ACCOUNT_SCHEMA,
    quarantine_invalid_lines,
    filter_valid_accounts,
)
from tallymill.plans.churn.handover import train_and_export_model
from tallymill.plans.churn.model import FEATURES, ChurnModel
from tallymill.sources.csv import parse_lines
from tallymill.sources.datasets import read_table
from tallymill.streaming.queries import stream_churn_scoring
from tests.support.brute_force import Churn, fold, is_finite, pairwise_auc, usable
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows, run_sql

TERMS = ["intercept", *FEATURES]
TOLERANCE = 1e-4


@pytest.fixture
def accounts(folder):
    return read_rows(folder, "churn_accounts")


def test_coefficients_match_maximum_likelihood_estimates(spark, folder, accounts):
    expected = list(zip(TERMS, Churn(usable(accounts)).beta))
    assert_same_rows(queries.logistic_fit(spark, folder), expected, TOLERANCE)


def test_fits_one_model_per_contract_with_enough_rows(spark, folder, accounts):
    by_contract = defaultdict(list)
    for account in usable(accounts):
        by_contract[account["contract"]].append(account)
    expected = [
        (contract, term, coefficient, len(rows))
        for contract, rows in by_contract.items()
        if 10 <= sum(row["churn_int"] for row in rows) <= len(rows) - 10
        for term, coefficient in zip(TERMS, Churn(rows, counted=usable(accounts)).beta)
    ]
    assert len(expected) < len(TERMS) * len(by_contract)
    assert_same_rows(queries.logistic_fit_by_contract(spark, folder), expected, 1e-6)


def test_unlabelled_accounts_are_scored_or_left_null(spark, folder, accounts):
    model = Churn(usable(accounts))
    expected = [
        (account["customer_id"], account["tenure"], *model.score(account))
        for account in accounts
        if account["churn_int"] is None
    ]
    assert {row[-1] for row in expected} == {None, 0, 1}
    assert_same_rows(queries.logistic_predict(spark, folder), expected, TOLERANCE)


def test_streaming_scores_match_batch_scores(spark, folder, accounts):
    model = Churn(usable(accounts))
    expected = [(a["customer_id"], a["tenure"], *model.score(a)[1:]) for a in accounts]
    assert_same_rows(stream_churn_scoring(spark, folder), expected, TOLERANCE)


def test_predictions_from_csv_match_reference(spark, folder):
    records = usable(run_sql(folder, sql.CSV_SCAN_TYPED).to_pylist())
    model = Churn(records)
    auc = pairwise_auc(model.outcomes(records))
    expected = [
        (
            record["customer_id"],
            record["churn_int"],
            model.index[record["payment_method"]],
        )
        + (*model.score(record)[1:], auc)
        for record in records
    ]
    assert_same_rows(queries.churn_prediction(spark, folder), expected, TOLERANCE)


def test_loaded_model_scores_csv_lines(spark, folder, accounts):
    model, expected = Churn(usable(accounts)), []
    lines_df = read_table(spark, folder, "churn_csv_lines")
    for record in (
        parse_lines(lines_df, ACCOUNT_SCHEMA, keep=["line_id"]).toArrow().to_pylist()
    ):
        *numeric_features, method_index = model.features(record)
        if record["payment_method"] is None or not all(
            map(is_finite, numeric_features)
        ):
            result = ("incomplete", None, None, None)
        elif method_index is None:
            result = ("unseen_method", None, None, None)
        else:
            result = (
                "scored",
                [*map(float, numeric_features), float(method_index)],
                *model.score(record)[1:],
            )
        expected.append((record["line_id"], record["customer_id"], *result))
    assert_same_rows(queries.churn_model_handover(spark, folder), expected, TOLERANCE)


def test_exported_model_works_with_mllib_evaluators(spark, awkward_folder, tmp_path):
    accounts_df = read_table(spark, awkward_folder, "churn_accounts")
    scored_df = train_and_export_model(accounts_df, f"{tmp_path}/model").transform(
        filter_valid_accounts(accounts_df)
    )
    auc = BinaryClassificationEvaluator(labelCol="churn_int", numBins=0).evaluate(
        scored_df
    )
    train_rows = usable(read_rows(awkward_folder, "churn_accounts"))
    assert auc == pytest.approx(pairwise_auc(Churn(train_rows).outcomes(train_rows)))
    assert (
        dict(scored_df.dtypes)["features"]
        == dict(scored_df.dtypes)["probability"]
        == "vector"
    )


def test_holdout_auc_matches_reference(spark, folder, accounts):
    splits = {
        "train": [account for account in usable(accounts) if fold(account) != 0],
        "test": [account for account in usable(accounts) if fold(account) == 0],
    }
    model = Churn(splits["train"])
    scores_and_labels = {name: model.outcomes(rows) for name, rows in splits.items()}
    expected = [
        (name, len(pairs), sum(label for _, label in pairs), pairwise_auc(pairs))
        for name, pairs in scores_and_labels.items()
    ]
    assert pairwise_auc(scores_and_labels["test"]) > 0.65
    assert_same_rows(
        queries.churn_holdout_evaluation(spark, folder), expected, TOLERANCE
    )


def test_cross_validation_reports_losses_and_best_reg_param(
    spark, folder, accounts, caplog
):
    expected, losses = [], defaultdict(list)
    for test_fold in range(5):
        train_rows = [
            account for account in usable(accounts) if fold(account) != test_fold
        ]
        test_rows = [
            account for account in usable(accounts) if fold(account) == test_fold
        ]
        for reg_param in (0.0, 0.01, 0.1):
            scores_and_labels = Churn(train_rows, reg_param).outcomes(test_rows)
            loss = mean(
                -math.log(p if label else 1 - p) for p, label in scores_and_labels
            )
            expected.append((reg_param, test_fold, len(scores_and_labels), loss))
            losses[reg_param].append(loss)
    with caplog.at_level("INFO", logger="tallymill"):
        assert_same_rows(queries.churn_cross_validation(spark, folder), expected, 1e-7)
    assert caplog.messages[-1].endswith(
        f" {min(losses, key=lambda p: mean(losses[p]))}"
    )


def test_calibration_bins_match_reference(spark, folder, accounts):
    bins = defaultdict(list)
    for probability, label in Churn(usable(accounts)).outcomes(usable(accounts)):
        bins[min(int(probability * 10), 9)].append((probability, label))
    expected = [
        (
            bin_index,
            len(pairs),
            sum(label for _, label in pairs),
            mean(p for p, _ in pairs),
        )
        for bin_index, pairs in bins.items()
    ]
    assert_same_rows(queries.churn_calibration(spark, folder), expected, TOLERANCE)


def test_model_queries_preserve_output_shape_on_empty_input(spark, empty_folder):
    def run_query(query):
        return collect_tuples(query(spark, empty_folder))

    assert run_query(queries.logistic_fit) == [(term, None) for term in TERMS]
    assert sorted(run_query(queries.churn_holdout_evaluation)) == [
        ("test", 0, 0, None),
        ("train", 0, 0, None),
    ]
    assert [row[2:] for row in run_query(queries.churn_cross_validation)] == [
        (0, None)
    ] * 15
    assert run_query(queries.logistic_fit_by_contract) == []
    assert (
        run_query(queries.churn_prediction)
        == run_query(queries.churn_model_handover)
        == []
    )
    assert run_query(stream_churn_scoring) == []


def test_model_save_and_load_preserves_scores(spark, awkward_folder, tmp_path):
    accounts_df = read_table(spark, awkward_folder, "churn_accounts")
    model = ChurnModel.fit(filter_valid_accounts(accounts_df))
    assert ChurnModel.load(spark, tmp_path) is None
    model.save(tmp_path)
    assert_same_rows(
        ChurnModel.load(spark, tmp_path).score(accounts_df), model.score(accounts_df)
    )
    with pytest.raises(FileExistsError):
        model.save(tmp_path)


def test_every_line_is_either_valid_or_quarantined(spark, awkward_folder, tmp_path):
    lines_df = read_table(spark, awkward_folder, "churn_csv_lines")
    quarantine_invalid_lines(lines_df, tmp_path)
    quarantined_df = spark.read.parquet(str(tmp_path))
    parsed_df = parse_lines(lines_df, ACCOUNT_SCHEMA, keep=["line_id"])
    combined_ids_df = quarantined_df.select("line_id").union(
        filter_valid_accounts(parsed_df).select("line_id")
    )
    assert_same_rows(combined_ids_df, parsed_df.select("line_id"))
    assert quarantined_df.select(*lines_df.columns).exceptAll(lines_df).isEmpty()
