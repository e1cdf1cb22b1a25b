"""Answer the ten standard questions about a shop's daily orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.measures import ORDER_TOTALS, mean_orders, mean_orders_half_up
from tillcast.functions.periods import month_label, month_number
from tillcast.operators.calendar_joins import with_calendar

FIRST_DAYS = 10
TOP_DAYS = 5
TITLES = {
    1: "What are the ten earliest days?",
    2: "On which days was there a promotion?",
    3: "Which five days had the most orders?",
    4: "For how many days is the order count known?",
    5: "How do days with and without a promotion compare?",
    6: "How do the months compare?",
    7: "How do the weekdays compare?",
    8: "How many days are missing from the calendar?",
    9: "What does the calendar say about the ten earliest days?",
    10: "Which days get no weekday from the calendar?",
}
_DAY_ATTRIBUTES = ("promo", "day_of_week", "is_weekend")
_WEEKDAY_QUESTION = 7
_MISSING_DAYS_QUESTION = 8


def answer_questions(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute all ten answers for every shop. ``position`` is the sort key within a question.

    Each day is exploded into the answer rows it contributes to. Ranking and grouping are both by
    shop, so all questions share one scan and one shuffle instead of ten of each.
    """
    shop_window = Window.partitionBy("shop_id")
    ranked_df = with_calendar(
        daily_df, calendar_df, "day_of_week", "is_weekend"
    ).withColumns(
        {
            "by_date": F.row_number().over(shop_window.orderBy("order_date")),
            "by_orders": F.row_number().over(
                shop_window.orderBy(F.desc("order_count"), "order_date")
            ),
        }
    )
    date_rank = F.col("by_date")
    orders_rank = F.col("by_orders")
    not_in_calendar = F.col("day_of_week").isNull()
    detail_positions = {
        1: F.when(date_rank <= FIRST_DAYS, date_rank),
        2: F.when(F.col("promo") == 1, date_rank),
        3: F.when(
            (orders_rank <= TOP_DAYS) & F.col("order_count").isNotNull(), orders_rank
        ),
        9: F.when(date_rank <= FIRST_DAYS, date_rank),
        10: F.when(not_in_calendar, date_rank),
    }
    group_positions = {
        4: F.lit(0),
        5: F.col("promo"),
        6: month_number("order_date"),
        7: F.coalesce("day_of_week", F.lit(-1)),
        8: F.lit(0),
    }
    question = F.col("question")
    position = F.col("position")
    positions = F.array(
        *[(detail_positions | group_positions)[number] for number in TITLES]
    )
    exploded_df = (
        ranked_df.select("*", F.posexplode(positions).alias("question", "position"))
        .filter(position.isNotNull())
        .withColumn("question", question + 1)
    )
    # Every day is assigned to the missing-days group so that its row always exists, but only days
    # missing from the calendar are counted.
    is_counted = (question != _MISSING_DAYS_QUESTION) | not_in_calendar
    detail_cols = [
        F.when(question.isin(*detail_positions), F.col(name)).alias(name)
        for name in ("order_date", *_DAY_ATTRIBUTES)
    ]
    answers_df = exploded_df.groupBy("shop_id", question, position, *detail_cols).agg(
        F.count_if(is_counted).alias("total_days"),
        F.count(F.when(is_counted, F.col("order_count"))).alias("valid_orders_days"),
        F.sum(F.when(is_counted, F.col("order_count"))).alias("sum_orders"),
    )
    avg_orders = F.when(question == _WEEKDAY_QUESTION, mean_orders_half_up()).otherwise(
        mean_orders()
    )
    return answers_df.select(
        "shop_id",
        question,
        position,
        _label(question, position).alias("group_label"),
        *_DAY_ATTRIBUTES,
        *ORDER_TOTALS,
        avg_orders.alias("avg_orders"),
    )


def titled_answers(answers_df: DataFrame) -> dict[str, DataFrame]:
    """Map each question title to its answer rows, sorted by shop and position."""
    return {
        title: answers_df.filter(F.col("question") == number)
        .orderBy("shop_id", "position")
        .drop("question", "position")
        for number, title in TITLES.items()
    }


def _label(question: Column, position: Column) -> Column:
    return (
        F.when(F.col("order_date").isNotNull(), F.col("order_date").cast("string"))
        .when(question.isin(4, _MISSING_DAYS_QUESTION), "all")
        .when(question == 6, month_label(position))
        .when((question == _WEEKDAY_QUESTION) & (position < 0), "none")
        .otherwise(position.cast("string"))
    )
