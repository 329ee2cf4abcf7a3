"""Jobs over the telemetry tables, each a function of (spark, data folder).

Every job reads the input tables from the folder it is given, by name
(``grid_readings``, ``grid_messages``, ``fact_hourly_prior``,
``fact_minutely_prior``, ``refresh_runs``), writes any tables it maintains
under the session's shared checkpoint folder, and returns its result as a
DataFrame.
"""
