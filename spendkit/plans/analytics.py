"""Analytics jobs over a tables folder: each reads ``payments`` (and requests) and returns all users' results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendkit.operators import aggregates, gaps, history, requests, risk, summary, trend
from spendkit.sources.tables import read_payments, read_table
from spendkit.workspace import materialize, new_run_dir

# Default date range of the summary report: the first half of 2025.
SUMMARY_START = dt.date(2025, 1, 1)
SUMMARY_END = dt.date(2025, 6, 30)


def user_summary_job(spark: SparkSession, tables_dir: str, start_date=SUMMARY_START, end_date=SUMMARY_END) -> DataFrame:
    return summary.user_summary(read_payments(spark, tables_dir), start_date, end_date)


def user_aggregates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.user_aggregates(read_payments(spark, tables_dir))


def spend_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.spend_rank(read_payments(spark, tables_dir))


def volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.volatility(read_payments(spark, tables_dir))


def risk_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.risk_history(read_payments(spark, tables_dir))


def top_whales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.top_whales(read_payments(spark, tables_dir))


def transaction_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.transaction_gaps(read_payments(spark, tables_dir))


def velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.velocity(read_payments(spark, tables_dir))


def simultaneous_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.simultaneous_transactions(read_payments(spark, tables_dir))


def risk_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_profile(read_payments(spark, tables_dir))


def risk_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_report(risk_profile_job(spark, tables_dir))


def risk_report_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk report as one JSON document per user, also written as a JSON-lines folder."""
    docs = materialize(risk.risk_report_json(risk_report_job(spark, tables_dir)))
    folder = f"{new_run_dir(spark, 'risk-json')}/documents"
    docs.select("body").write.mode("error").text(folder)
    return docs


def risk_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_flags(read_payments(spark, tables_dir))


def activity_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.activity_span(read_payments(spark, tables_dir))


def daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.daily_totals(read_payments(spark, tables_dir))


def calendar_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.calendar_days(read_payments(spark, tables_dir))


def fill_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.fill_days(read_payments(spark, tables_dir))


def spend_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.spend_trend(read_payments(spark, tables_dir))


def chart_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.chart_series(read_payments(spark, tables_dir))


def summary_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.summary_requests(read_table(spark, tables_dir, "api_requests"), read_payments(spark, tables_dir))


def risk_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.risk_requests(read_table(spark, tables_dir, "api_requests"), risk_profile_job(spark, tables_dir))


def trend_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.trend_requests(read_table(spark, tables_dir, "api_requests"), spend_trend_job(spark, tables_dir))
