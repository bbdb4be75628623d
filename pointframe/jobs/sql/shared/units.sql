units (time_unit, unit, nanos) AS (
    VALUES ('s', 's', 1000000000), ('ms', 'ms', 1000000), ('us', 'us', 1000), ('ns', 'ns', 1),
           ('second', 's', 1000000000), ('millisecond', 'ms', 1000000),
           ('microsecond', 'us', 1000), ('nanosecond', 'ns', 1), (NULL, 'ns', 1)
)
