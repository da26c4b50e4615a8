"""Read-only validation rules for generated SQL. Statements are treated as data and never executed.

Validation is keyword-based, with no special handling of quotes or comments. It only screens
statements before execution; `plans.sql_gateway` restricts what they can access at runtime.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.text import WHITE_SPACE, strip
from swathmart.functions.times import month_label
from swathmart.model import CACHE_TABLE, FACT_TABLE

# Write and maintenance keywords. If a statement has several, the first in this list is reported.
BLOCKED_WORDS = (
    "insert",
    "update",
    "delete",
    "drop",
    "truncate",
    "alter",
    "create",
    "grant",
    "revoke",
    "replace",
    "copy",
    "vacuum",
    "analyze",
    "reindex",
)
# Tables that a statement may reference, with or without the schema qualifier.
ALLOWED_TABLES = (FACT_TABLE, CACHE_TABLE)
SCHEMA = "public"
# Sentinel that the language model is told to return when the tables can't answer a question.
CANNOT_ANSWER = "cannot_answer"

ACCEPTED = "ok"

_WORD_CHARS = r"\p{L}\p{N}_"
_CODE_FENCE_PATTERN = "```(sql)?"
_BLOCKED_WORD_PATTERN = (
    rf"(?i)(?<![{_WORD_CHARS}])({'|'.join(BLOCKED_WORDS)})(?![{_WORD_CHARS}])"
)
_TABLE_NAME_PATTERN = rf"(?i)(?:from|join)[{WHITE_SPACE}]++([{_WORD_CHARS}.]+)"


def clean_text(column: str) -> Column:
    """Strip code fences and surrounding whitespace from a response. Null becomes an empty string."""
    return strip(
        F.regexp_replace(F.coalesce(column, F.lit("")), _CODE_FENCE_PATTERN, "")
    )


def audit_sql(df: DataFrame, column: str = "raw_sql") -> DataFrame:
    """Validate SQL strings, adding `clean_sql`, lowercase `table_names`, `verdict` and `detail`.

    The verdict is the first that applies of `empty`, `not_select`, `blocked_word`, `bad_table`,
    `cannot_answer` and `ok`. The detail names the blocked keyword or the disallowed tables.
    """
    clean_sql = F.col("clean_sql")

    def extract_lowercase_matches(pattern: str) -> Column:
        return F.transform(
            F.regexp_extract_all(clean_sql, F.lit(pattern)), lambda word: F.lower(word)
        )

    allowed_names = [*ALLOWED_TABLES, *(f"{SCHEMA}.{name}" for name in ALLOWED_TABLES)]
    blocked_matches = F.array_intersect(
        F.lit(list(BLOCKED_WORDS)), extract_lowercase_matches(_BLOCKED_WORD_PATTERN)
    )
    disallowed_tables = F.sort_array(
        F.array_except("table_names", F.lit(allowed_names))
    )
    verdict = (
        F.when(clean_sql == "", "empty")
        .when(~clean_sql.rlike(r"(?i)\Aselect"), "not_select")
        .when(F.col("blocked").isNotNull(), "blocked_word")
        .when(F.size(disallowed_tables) > 0, "bad_table")
        .when(F.lower(clean_sql).contains(CANNOT_ANSWER), CANNOT_ANSWER)
        .otherwise(ACCEPTED)
    )
    detail = F.when(F.col("verdict") == "blocked_word", F.col("blocked")).when(
        F.col("verdict") == "bad_table", F.array_join(disallowed_tables, ",")
    )
    return (
        df.withColumn("clean_sql", clean_text(column))
        .withColumns(
            {
                "table_names": extract_lowercase_matches(_TABLE_NAME_PATTERN),
                "blocked": F.get(blocked_matches, 0),
            }
        )
        .withColumn("verdict", verdict)
        .withColumn("detail", detail)
        .drop("blocked")
    )


def summarize_table_usage(requests: DataFrame) -> DataFrame:
    """Count total and accepted requests per month and referenced table.

    Duplicate deliveries of a request count once. Requests that reference no table count under null.
    """
    unqualified_names = F.transform(
        "table_names", lambda name: F.regexp_replace(name, rf"\A{SCHEMA}\.", "")
    )
    # Validate before deduplicating, so that only narrow rows without the SQL text are shuffled.
    table_references = audit_sql(requests).select(
        "request_id",
        "asked_at",
        (F.col("verdict") == ACCEPTED).alias("accepted"),
        F.explode_outer(unqualified_names).alias("table_name"),
    )
    return (
        table_references.distinct()
        .groupBy(month_label("asked_at").alias("month"), "table_name")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("accepted").alias("accepted"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )


def build_question_report(requests: DataFrame) -> DataFrame:
    """Report each question's request count, most frequent response (`clean_sql`) and its `verdict`.

    Responses are compared after cleaning. Ties go to the lexicographically smallest response.
    """
    cleaned_requests = requests.select(
        "request_id",
        strip("question").alias("question"),
        clean_text("raw_sql").alias("reply"),
    )
    questions = (
        cleaned_requests.where("question != ''")
        .groupBy("question", "reply")
        .agg(*aliased_exprs(times="count(DISTINCT request_id)"))
        .groupBy("question")
        .agg(
            *aliased_exprs(
                requests="sum(times)", usual_reply="min(struct(-times, reply)).reply"
            )
        )
    )
    audited = audit_sql(questions, "usual_reply")
    return audited.select("question", "requests", "clean_sql", "verdict", "detail")
