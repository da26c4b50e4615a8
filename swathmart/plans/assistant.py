"""Text-to-SQL: answer natural language questions with SQL generated by a language model.

The model is any callable that maps a prompt to a response. It receives only the schema, never any
data, and its response is treated as untrusted input, like everything else sent to the gateway.
"""

from collections.abc import Callable

from swathmart.model import CACHE_TABLE, FACT_TABLE
from swathmart.operators.sql_rules import CANNOT_ANSWER
from swathmart.plans.sql_gateway import Answer, SqlGateway

LanguageModel = Callable[[str], str]

_PROMPT = f"""\
Answer the question with one Spark SQL statement that begins with SELECT, and nothing else.
If the tables don't hold the answer, reply {CANNOT_ANSWER.upper()}.

{{tables}}

{FACT_TABLE} has one row per scene and product of a radar observation, so count observations with
count(DISTINCT observation_id). Statuses come in any case; compare them with lower().
{CACHE_TABLE} counts those rows per radar configuration (rc_id) and period; period_type is
'monthly', 'weekly' or 'yearly'.

Question: {{question}}
SQL:"""


class Assistant:
    """Generates SQL with a language model and runs it through the SQL gateway."""

    def __init__(self, gateway: SqlGateway, model: LanguageModel):
        self._gateway = gateway
        self._model = model

    def ask(self, question: str) -> Answer:
        """Return the query result for a question, or the reason it could not be answered."""
        if not question.strip():
            raise ValueError("the question is empty")
        return self._gateway.run(self._model(self.prompt(question)))

    def prompt(self, question: str) -> str:
        """Build the prompt from the question and the current schemas of the published tables."""
        table_schemas = (
            f"Table {name}({', '.join(' '.join(column) for column in df.dtypes)})"
            for name, df in self._gateway.tables.items()
        )
        return _PROMPT.format(
            tables="\n".join(table_schemas), question=question.strip()
        )
