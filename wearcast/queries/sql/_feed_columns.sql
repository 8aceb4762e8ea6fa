-- The columns of each feed, with their type and the order in which faults are reported.
SELECT * FROM (VALUES
  ('telemetry', 'datetime', 'timestamp', 1), ('telemetry', 'machineid', 'int', 2),
  ('telemetry', 'volt', 'float', 3), ('telemetry', 'rotate', 'float', 4),
  ('telemetry', 'pressure', 'float', 5), ('telemetry', 'vibration', 'float', 6),
  ('machine_errors', 'datetime', 'timestamp', 1), ('machine_errors', 'machineid', 'int', 2),
  ('machine_errors', 'errorid', 'string', 3),
  ('maint', 'datetime', 'timestamp', 1), ('maint', 'machineid', 'int', 2),
  ('maint', 'comp', 'string', 3),
  ('failures', 'datetime', 'timestamp', 1), ('failures', 'machineid', 'int', 2),
  ('failures', 'failure', 'string', 3),
  ('machines', 'machineid', 'int', 1), ('machines', 'model', 'string', 2),
  ('machines', 'age', 'int', 3)
) AS declared(feed, column_name, data_type, place)
