"""Select and format the collection actions for a creditor's daily reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from linekeeper.functions.times import report_file_name


def build_report_lines(actions: DataFrame, creditor: int) -> DataFrame:
    """Return the creditor's dated actions with ``report_date``, ``file_name`` and ``line``."""
    dated_actions = actions.filter(col("gestion_cliente") == creditor).dropna(
        subset="fecha_gestion"
    )
    return dated_actions.withColumns(
        {
            "report_date": col("fecha_gestion"),
            "file_name": report_file_name("fecha_gestion"),
            "line": coalesce("linea", lit("")),
        }
    )
