"""hourcast: hourly demand forecasting from timestamped events, built on Spark.

Events (taxi trips, clicks, ...) are rolled up into regular hourly series,
audited and repaired, turned into lagged feature tables with a look-ahead
label, profiled, fitted with Spark ML regressors, kept in a versioned model
registry and scored into forecast tables.

Sub-packages:

* ``sources``   -- declared schemas, readers and the versioned table store
* ``functions`` -- column expressions (wall-clock hours, target calendar, factors)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``ml``        -- design matrix, model fitting, scoring and summaries
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the hourly counts
"""

HORIZON_HOURS = 5
HOUR_LAGS = 7
DAY_LAGS = 7
