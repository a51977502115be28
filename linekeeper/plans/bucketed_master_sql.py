"""DuckDB reference query for the initial merge into a bucketed master."""

from linekeeper.plans.common_sql import KEY
from linekeeper.plans.service_master_sql import MERGE_SERVICE_STATUS

MERGE_BUCKETED_MASTER = (
    f"SELECT {KEY}, cod_estado, telefono FROM ({MERGE_SERVICE_STATUS})"
)
