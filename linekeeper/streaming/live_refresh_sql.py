"""DuckDB SQL for the final result of the streaming refresh, identical to the batch refresh."""

from linekeeper.plans.refresh_sql import REFRESH_PHONE_STATUS

STREAM_DELTA_REFRESH = REFRESH_PHONE_STATUS
