"""Reporting jobs. They use only the training split to avoid leaking holdout data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillcast import schemas
from tillcast.errors import InputError
from tillcast.execution import cached, run_concurrently
from tillcast.functions.measures import (
    ORDER_TOTALS,
    mean_orders_half_even,
    mean_orders_half_up,
)
from tillcast.functions.periods import DEFAULT_PERIODS, Periods, weekday_name
from tillcast.models.features import filter_splits
from tillcast.operators import calendar_joins, cleaning, questions, summaries
from tillcast.operators.distributions import DEFAULT_BINS
from tillcast.operators.history_audits import find_report_blockers
from tillcast.operators.raw_audits import compare_raw_and_clean
from tillcast.operators.summaries import Grouping, month_grouping
from tillcast.plans.load import TRAINING_TABLE
from tillcast.plans.prepare import assessed
from tillcast.sources.filing import Locations
from tillcast.sources.inputs import read_calendar, read_deliveries, read_history
from tillcast.sources.versions import Version, publish

CALENDAR_TABLE = "calendar"
REPORTS = ("by_promo", "by_month", "by_weekday")
# Report consumers expect the Polish name for the group column.
GROUP_COLUMN = "grupa"


def export_reports(
    spark: SparkSession,
    history: str,
    calendar: str,
    output: str,
    periods: Periods = DEFAULT_PERIODS,
) -> Version:
    """Load and audit the training tables, then export each shop's promo, month and weekday report.

    Publishes the tables ``orders_train`` and ``calendar`` (also registered as temp views),
    ``failed_audits``, and the CSV reports ``by_promo``, ``by_month`` and ``by_weekday``.
    Shops that fail an audit are excluded from all reports.
    """
    train_df = _read_training_days(spark, history, periods)
    calendar_df = read_calendar(spark, calendar)
    with publish(spark, output) as run:
        days_df, calendar_df = run_concurrently(
            spark,
            partial(run.write, TRAINING_TABLE, train_df),
            partial(run.write, CALENDAR_TABLE, calendar_df),
        )
        failed_audits_df = run.write(
            "failed_audits", find_report_blockers(days_df, calendar_df)
        )
        sections_df = _build_report_sections(
            calendar_joins.with_weekday(days_df, calendar_df)
        )
        # Totals are computed before the calendar join, so reconciling them also validates the join.
        totals_df = summaries.summarise(days_df, ["shop_id"]).join(
            failed_audits_df, "shop_id", "left_anti"
        )
        with cached(
            sections_df.join(failed_audits_df, "shop_id", "left_anti")
        ) as summary:
            summaries.require_sections_match_totals(
                summary, totals_df, "shop_id", REPORTS
            )
            run_concurrently(
                spark,
                *[partial(_export_report, run, summary, name) for name in REPORTS],
            )
    days_df.createOrReplaceTempView(TRAINING_TABLE)
    calendar_df.createOrReplaceTempView(CALENDAR_TABLE)
    return run


def export_shop_reports(
    spark: SparkSession, data: str, output: str, periods: Periods = DEFAULT_PERIODS
) -> Version:
    """Export every shop's promo, month and weekday report from prepared data, without audits.

    Publishes the CSV reports ``by_promo``, ``by_month`` and ``by_weekday``.
    """
    days_df = read_history(spark, data, [*schemas.DAY_KEY, "promo", "order_count"])
    sections_df = _build_report_sections(
        filter_splits(days_df, "train", periods=periods)
    )
    with publish(spark, output) as run, cached(sections_df) as summary:
        summary.count()
        run_concurrently(
            spark, *[partial(_export_report, run, summary, name) for name in REPORTS]
        )
    return run


def explore_training_data(
    spark: SparkSession, raw: Locations, calendar: str, output: str
) -> Version:
    """Build each shop's weekday, promo, month and histogram tables from raw training rows.

    Publishes ``prepared``, ``rejected_datasets``, ``quality`` (counts before and after cleaning)
    and ``tables``.
    """
    raw_df = read_deliveries(spark, raw, calendar).filter(F.col("split") == "train")
    calendar_df = read_calendar(spark, calendar)
    exhaustive_groupings = {
        "weekday": Grouping(F.col("day_of_week")),
        "promo": Grouping(F.col("promo")),
        "month": month_grouping(),
    }
    groupings = {
        **exhaustive_groupings,
        "histogram": Grouping(DEFAULT_BINS.lower_edge(F.col("order_count"))),
    }
    with publish(spark, output) as run, assessed(raw_df, calendar_df) as (
        days_df,
        rejected_df,
    ):
        cleaned_df = cleaning.select_accepted_days(days_df)
        prepared_df = run.write(
            "prepared", calendar_joins.with_weekday(cleaned_df, calendar_df)
        )

        def write_tables() -> None:
            sections_df = summaries.summarise_sections(
                prepared_df, ["shop_id"], groupings
            )
            tables_df = sections_df.filter(F.col("group_code").isNotNull()).select(
                "shop_id",
                "section",
                "group_label",
                *ORDER_TOTALS,
                mean_orders_half_even(),
            )
            written_df = run.write("tables", tables_df.fillna(0, ["sum_orders"]))
            totals_df = summaries.summarise(cleaned_df, ["shop_id"])
            summaries.require_sections_match_totals(
                written_df, totals_df, "shop_id", list(exhaustive_groupings)
            )

        run_concurrently(
            spark,
            write_tables,
            lambda: run.write("quality", compare_raw_and_clean(days_df)),
            lambda: run.write("rejected_datasets", rejected_df),
        )
    return run


def answer_standard_questions(
    spark: SparkSession,
    history: str,
    calendar: str,
    output: str,
    periods: Periods = DEFAULT_PERIODS,
) -> Version:
    """Answer the ten standard questions about every shop's training data.

    Registers the temp views ``orders_train`` and ``calendar`` for ad hoc SQL, and publishes
    ``answers``, partitioned by question. Each partition is also exposed as a table (``question_1``
    and so on). Use :func:`read_answers` to get the sorted answers keyed by title.
    """
    days_df = _read_training_days(spark, history, periods)
    calendar_df = read_calendar(spark, calendar)
    days_df.createOrReplaceTempView(TRAINING_TABLE)
    calendar_df.createOrReplaceTempView(CALENDAR_TABLE)
    with publish(spark, output, titles=questions.TITLES) as run:
        answers_df = questions.answer_questions(days_df, calendar_df)
        sorted_df = answers_df.sortWithinPartitions("question", "shop_id", "position")
        run.write("answers", sorted_df, "question")
        for number in questions.TITLES:
            run.name_part(
                f"question_{number}",
                "answers",
                f"question = {number}",
                answers_df.columns,
            )
    return run


def read_answers(run: Version) -> dict[str, DataFrame]:
    """Return the sorted answers from :func:`answer_standard_questions`, keyed by title."""
    return questions.titled_answers(run.read("answers"))


def _read_training_days(
    spark: SparkSession, history: str, periods: Periods
) -> DataFrame:
    days_df = read_history(spark, history)
    if not isinstance(days_df.schema["order_count"].dataType, NumericType):
        raise InputError(
            f"order_count in {history} is not numeric, so text could pose as null"
        )
    return filter_splits(days_df, "train", periods=periods).to(schemas.CLEAN_DAYS)


def _build_report_sections(days_df: DataFrame) -> DataFrame:
    weekday_grouping = Grouping(F.col("day_of_week"), weekday_name)
    groupings = Grouping(F.col("promo")), month_grouping(), weekday_grouping
    return summaries.summarise_sections(
        days_df, ["shop_id"], dict(zip(REPORTS, groupings))
    )


def _export_report(run: Version, summary: DataFrame, name: str) -> None:
    sorted_df = summary.filter(F.col("section") == name).orderBy(
        "shop_id", "group_code"
    )
    report_df = sorted_df.select(
        "shop_id",
        F.col("group_label").alias(GROUP_COLUMN),
        *ORDER_TOTALS,
        mean_orders_half_up(),
    )
    run.export(name, report_df)
