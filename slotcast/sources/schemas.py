"""Schemas of the input tables and of the intermediate tables passed between stages."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from slotcast.settings import TARGETS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


QUEUE_KEY_SCHEMA = schema(queue_id=LONG)
EMPTY_KEY_SCHEMA = schema()

RAW_CALLS_SCHEMA = schema(
    first_name=STRING,
    last_name=STRING,
    calling_number=STRING,
    time_stamp=STRING,
    talk_time=STRING,
    answered=STRING,
)
CALLS_SCHEMA = schema(time_stamp=TIME, talk_time=DOUBLE, answered=STRING)
SLOTS_SCHEMA = schema(interval_start=TIME, volume=LONG, aht=DOUBLE)
SERIES_SCHEMA = schema(schema(period=STRING), SLOTS_SCHEMA)

PARAMETERS_SCHEMA = schema(
    n_estimators=INT,
    max_depth=INT,
    learning_rate=DOUBLE,
    subsample=DOUBLE,
    colsample_bytree=DOUBLE,
    min_child_weight=INT,
    reg_lambda=DOUBLE,
    reg_alpha=DOUBLE,
    objective=STRING,
)
PREDICTED_VALUES_SCHEMA = schema(
    **{
        f"{target.column}_{suffix}": DOUBLE
        for target in TARGETS
        for suffix in ("true", "pred_gbt", "pred_naive", "pred_seasonal")
    }
)
PREDICTIONS_SCHEMA = schema(
    schema(period=STRING, interval_start=TIME), PREDICTED_VALUES_SCHEMA
)
METRICS_SCHEMA = schema(
    period=STRING,
    target=STRING,
    naive_mae=DOUBLE,
    seasonal_mae=DOUBLE,
    gbt_mae=DOUBLE,
    train_rows=LONG,
    test_rows=LONG,
)
BEST_PARAMETERS_SCHEMA = schema(
    schema(period=STRING, target=STRING, val_mae=DOUBLE), PARAMETERS_SCHEMA
)

INPUT_SCHEMAS = {
    "call_log": schema(
        schema(row_index=LONG), QUEUE_KEY_SCHEMA, RAW_CALLS_SCHEMA, received_at=TIME
    ),
    "call_files": schema(
        file_id=LONG, queue_id=LONG, file_name=STRING, csv_text=STRING
    ),
    "call_archive": schema(
        queue_id=LONG, time_stamp=STRING, talk_time=STRING, answered=STRING
    ),
    "call_queues": schema(
        queue_id=LONG,
        queue_name=STRING,
        site=STRING,
        opens_minute=INT,
        closes_minute=INT,
    ),
    "slot_history": schema(QUEUE_KEY_SCHEMA, SLOTS_SCHEMA),
    "search_spaces": schema(
        setting_id=LONG,
        target=STRING,
        period=STRING,
        param=STRING,
        choices=ArrayType(STRING),
    ),
    "backtest_runs": schema(
        run_id=LONG, queue_id=LONG, started_at=TIME, period_args=ArrayType(STRING)
    ),
    "run_metrics": schema(schema(line_id=LONG, run_id=LONG), METRICS_SCHEMA),
    "run_params": schema(schema(line_id=LONG, run_id=LONG), BEST_PARAMETERS_SCHEMA),
    "run_predictions": schema(schema(run_id=LONG), PREDICTIONS_SCHEMA),
}

# Columns that may be missing from an input, in which case they are read as null.
OPTIONAL_COLUMNS = ("row_index",)
