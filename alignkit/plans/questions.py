"""Analysts' own SQL questions to the fact table.

A question reads ``facts(country, indicators, years)`` like a table: the rows of the fact table of that
country, those indicators and fiscal years.  NULL applies no filter, an empty list gives no rows.
Spark plans the question and the fact table as one query, so its filters are applied before the
values are added up.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from alignkit import schemas
from alignkit.operators import combine
from alignkit.sources.tables import Inputs

DEFAULT_QUESTION = """
SELECT snu1, period, count(*) AS n_sites, sum(pepfar) AS pepfar_total
FROM facts('Norvanda', array('TX_CURR', 'TX_NEW'), array(2022, 2023))
WHERE reported_by = 'PEPFAR'
GROUP BY snu1, period"""

# Words of functions that run code of their own choice.
RUN_CODE = re.compile(r"\b(reflect|try_reflect|java_method)\b", re.IGNORECASE)


class Refused(ValueError):
    """A statement that is no question to the fact table."""


def check_question(spark: SparkSession, statement: str) -> None:
    """Raise ``Refused`` unless ``statement`` is a query that reads ``facts`` and its own subqueries only.
    Spark's grammar for queries has no statement that changes anything."""
    try:
        parsed = spark._jsparkSession.sessionState().sqlParser().parseQuery(statement).toString()
    except Exception as error:
        raise Refused(f"not a query: {error}") from error
    named = {name for names in re.findall(r"CTE \[(.*?)\]", parsed) for name in names.lower().split(", ")}
    for relation in re.findall(r"UnresolvedRelation \[(.*?)\], \[", parsed):
        # A subquery's name may not stand for a table elsewhere in the statement.
        if relation.lower() not in named or spark.catalog.tableExists(relation):
            raise Refused(f"only facts(country, indicators, years) can be read, not {relation}")
    if RUN_CODE.search(statement):
        raise Refused("functions that run code are not allowed")


def ask(facts: DataFrame, statement: str) -> DataFrame:
    """The result of one SQL query over ``facts(country, indicators, years)``.  Anything else is refused
    before it is run.  The session's temporary function ``facts`` is replaced for the moment."""
    spark, view = facts.sparkSession, f"facts_{uuid.uuid4().hex}"
    check_question(spark, statement)
    facts.createOrReplaceTempView(view)
    try:
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION facts(country STRING, indicators ARRAY<STRING>, years ARRAY<INT>)
            RETURNS TABLE ({schemas.COMBINED})
            RETURN SELECT * FROM {view}
            WHERE (country IS NULL OR ou = country)
              AND (indicators IS NULL OR array_contains(indicators, indicator))
              AND (years IS NULL OR array_contains(years, period))""")
        return spark.sql(statement)
    finally:
        spark.sql("DROP TEMPORARY FUNCTION IF EXISTS facts")
        spark.catalog.dropTempView(view)


def ask_facts(spark: SparkSession, data_dir: str, statement: str = DEFAULT_QUESTION) -> DataFrame:
    """One question to the fact table of a data folder."""
    return ask(combine.combined_data(Inputs(spark, data_dir)), statement)
