"""The topic's message format, ``signame,time,ecg1,ecg2,ecg3``, and what can go wrong with delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    char_length,
    col,
    count,
    count_if,
    current_timestamp,
    get,
    greatest,
    lit,
    when,
    xxhash64,
)

from wardwave.functions.columns import ColumnOrName, any_of, finite_or_null
from wardwave.functions.text import (
    is_decimal,
    join_fields,
    number_to_string,
    split_fields,
)
from wardwave.functions.times import (
    HOSPITAL_ZONE,
    SECOND,
    ZONED_TIME_PATTERN,
    is_zoned_time,
    to_local_time,
    micros,
    micros_between,
    utc_offset_minutes,
    time_bucket_index,
    format_zoned_timestamp,
)
from wardwave.operators.ordering import (
    prevent_filter_pushdown,
    first_per_key,
    with_preceding_max,
)
from wardwave.schemas import ARRIVAL_ORDER, LEADS, PATIENT_TIME_KEY

MESSAGE_FIELDS = (*PATIENT_TIME_KEY, *LEADS)
MAX_NAME_LENGTH = 50

# Fast path: nearly all messages match this pattern and can be cast safely without a regex check per field.
_COMMON_MESSAGE_PATTERN = rf"\A[^,]*+,{ZONED_TIME_PATTERN},[0-9.,-]*+\z"


def encode_messages(samples: DataFrame, zone: str = HOSPITAL_ZONE) -> DataFrame:
    """Serialize each sample into a ``value`` column. String-typed leads are written verbatim."""
    dtypes = dict(samples.dtypes)
    lead_cols = [
        lead if dtypes[lead] == "string" else number_to_string(lead) for lead in LEADS
    ]
    encoded_df = samples.withColumn(
        "value",
        join_fields("signame", format_zoned_timestamp("time", zone), *lead_cols),
    )
    return prevent_filter_pushdown(encoded_df, ["value"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``value`` into five typed columns and add ``n_fields``. Missing or malformed fields are null."""
    fields = col("_fields")
    is_common_format = col("_ordinary")

    def parse_field(
        position: int, is_well_formed: Callable[[Column], Column], data_type: str
    ) -> Column:
        text = get(fields, position)
        return when(is_common_format | is_well_formed(text), text.try_cast(data_type))

    return (
        messages.withColumns(
            {
                "_fields": split_fields("value"),
                "_ordinary": col("value").rlike(_COMMON_MESSAGE_PATTERN),
            }
        )
        .withColumns(
            {
                "n_fields": array_size(fields),
                "signame": get(fields, 0),
                "time": parse_field(1, is_zoned_time, "timestamp"),
                **{
                    lead: parse_field(position, is_decimal, "float")
                    for position, lead in enumerate(LEADS, 2)
                },
            }
        )
        .withColumns({lead: finite_or_null(lead) for lead in LEADS})
        .drop("_fields", "_ordinary")
    )


def sample_reject_reason() -> Column:
    """Return the reason a parsed sample violates the sample table's constraints, or null if it is valid."""
    return (
        when(~char_length("signame").between(1, MAX_NAME_LENGTH), "bad_name")
        .when(col("time").isNull(), "bad_time")
        .when(any_of(col(lead).isNull() for lead in LEADS), "bad_lead")
    )


def validate_samples(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reject_reason``, which is null for valid messages.

    The reason is the first match among ``empty``, ``field_count``, ``bad_name``, ``bad_time`` and
    ``bad_lead``. Messages are validated independently, so an invalid one never affects a valid one.
    """
    reason = (
        when(col("value").isNull() | (col("value") == ""), "empty")
        .when(col("n_fields") != len(MESSAGE_FIELDS), "field_count")
        .otherwise(sample_reject_reason())
    )
    validated_df = (
        decode_messages(messages).withColumn("reject_reason", reason).drop("n_fields")
    )
    return prevent_filter_pushdown(validated_df, [*MESSAGE_FIELDS, "reject_reason"])


def validate_messages(messages: DataFrame) -> DataFrame:
    """Like :func:`validate_samples`, but keep the raw payload only for rejected messages."""
    return validate_samples(messages).withColumn(
        "value", when(col("reject_reason").isNotNull(), col("value"))
    )


def valid_samples(messages: DataFrame) -> DataFrame:
    """Return the samples decoded from valid messages, keeping all input columns except the raw payload."""
    return (
        validate_samples(messages)
        .filter(col("reject_reason").isNull())
        .drop("value", "reject_reason")
    )


def stamp_ingest_time(
    df: DataFrame, now: ColumnOrName | None = None, zone: str = HOSPITAL_ZONE
) -> DataFrame:
    """Add ``now`` (default: the current time) as a local ``stamp`` that is unambiguous across DST transitions."""
    now = current_timestamp() if now is None else now
    return df.withColumns(
        {
            "stamp": format_zoned_timestamp(now, zone),
            "local_time": to_local_time(now, zone),
            "offset_minutes": utc_offset_minutes(now, zone),
        }
    )


def with_row_labels(df: DataFrame, batchnum: int | Column) -> DataFrame:
    """Add the ``id`` and ``batchnum`` columns that stored rows carry.

    The id is a hash of the key, so it is deterministic across task retries. It is never used as a key itself.
    """
    return df.withColumns(
        {"id": xxhash64(*PATIENT_TIME_KEY), "batchnum": lit(batchnum).cast("long")}
    )


def dedupe_samples(
    samples: DataFrame,
    keys: Sequence[str] = PATIENT_TIME_KEY,
    order: Sequence[str] = ("id",),
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first sample by ``order`` and adding the key's row count as ``n_copies``."""
    return first_per_key(samples, keys, order, count("*").alias("n_copies"))


def compare_resends(samples: DataFrame) -> DataFrame:
    """Return each sample's first delivery, counting deliveries (``n_copies``) and distinct values (``n_versions``)."""
    # Grouping normalizes -0 to 0, so group on copies of the lead columns to preserve the original values.
    lead_copies = {f"_{lead}": col(lead) for lead in LEADS}
    versions_df = dedupe_samples(
        samples.withColumns(lead_copies),
        [*PATIENT_TIME_KEY, *lead_copies],
        ARRIVAL_ORDER,
    )
    version_counts_df = versions_df.drop(*lead_copies).withColumnRenamed(
        "n_copies", "_n"
    )
    agg_exprs = F.sum("_n").alias("n_copies"), count("*").alias("n_versions")
    return first_per_key(
        version_counts_df, PATIENT_TIME_KEY, ARRIVAL_ORDER, *agg_exprs
    ).drop("_n")


def message_disorder(
    samples: DataFrame, late_threshold: timedelta = 10 * SECOND
) -> DataFrame:
    """Summarize, per patient, arrival lag and how far out-of-order samples trail the max event time seen so far."""
    running_max_df = with_preceding_max(
        samples.select(*PATIENT_TIME_KEY, *ARRIVAL_ORDER),
        keys=["signame"],
        order=ARRIVAL_ORDER,
        block=time_bucket_index("arrived_at", 2 * SECOND),
        value="time",
        name="_newest",
    )
    behind_us = micros_between("time", "_newest")
    lag_us = micros_between("time", "arrived_at")
    return running_max_df.groupBy("signame").agg(
        count("*").alias("n_messages"),
        count_if(behind_us > 0).alias("n_out_of_order"),
        greatest(F.max(behind_us), lit(0)).alias("max_behind_us"),
        F.min(lag_us).alias("min_lag_us"),
        F.max(lag_us).alias("max_lag_us"),
        count_if(lag_us > micros(late_threshold)).alias("n_late"),
    )
