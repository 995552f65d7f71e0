"""Validate input against its table's schema and constraints, reporting every violation per row.

Each validator returns all input rows with the table's typed columns and `faults`, an array of
`reason:column` strings that is empty for a valid row. The reasons are:

    malformed       the line cannot be parsed as a record (no column, and no other fault)
    required        a required value is missing or null
    type            the value cannot be parsed as the column's type
    range           a number overflows its column's type or is out of bounds
    length          a string exceeds the maximum length
    case            a symbol that is loaded without normalization is not upper case
    domain          a string is not one of the allowed values
    unknown_tenant  the tenant does not exist
    tenancy         the session's tenant is unset or differs from the row's
    stale           a feed writer found that the row is older than a conflicting stored row

Input lines have `line_id`, `file_path`, `session_tenant` and `line_text`, whether they come from
a file or from a landing table. Only rejected rows keep their `line_text`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    char_length,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnan,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    zeroifnull,
)

from quotelake.catalog import Field, TableSpec
from quotelake.functions import json_values
from quotelake.functions.text_values import (
    is_blank_or_comment,
    try_parse_as,
    read_date,
    read_timestamp,
    spells_integer,
    spells_number,
    spells_whole_number,
)
from quotelake.operators.tenancy import with_known_tenant
from quotelake.session import with_parsed_column_once

_TIME_READERS = {"timestamp": read_timestamp, "date": read_date}


def is_valid() -> Column:
    return size("faults") == 0


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `ValueError` if `df` is missing any of `columns`."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"the input lacks the columns {missing}")


def normalise_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Upper-case symbols and replace nulls with the column defaults."""
    default_fields = [field for field in spec.fields if field.default is not None]
    return df.withColumns(
        {field.name: upper(field.name) for field in spec.fields if field.upper_case}
        | {
            field.name: coalesce(field.name, lit(field.default))
            for field in default_fields
        }
    )


def collect_faults(*faults: Column) -> Column:
    """Collect the non-null `faults` into an array."""
    # Unlike array_compact, these functions run inside whole-stage code generation.
    return array_remove(split(concat_ws(",", *faults), ","), "")


def unknown_tenant_fault() -> Column:
    """Flag rows whose tenant does not exist. Requires the column added by `with_known_tenant`."""
    is_unknown = col("tenant_id").isNotNull() & ~col("known_tenant")
    return when(is_unknown, "unknown_tenant:tenant_id")


def tenant_mismatch_fault() -> Column:
    tenant = col("tenant_id")
    is_mismatch = tenant.isNotNull() & ~tenant.eqNullSafe(col("session_tenant"))
    return when(is_mismatch, "tenancy:tenant_id")


def missing_seq_fault() -> Column:
    """Flag rows without a `seq`, which cannot be ordered against other rows with the same key."""
    return when(col("seq").isNull(), "required:seq")


def validate_rows(df: DataFrame, spec: TableSpec, *extra_faults: Column) -> DataFrame:
    """Validate the raw values of typed rows and cast them to the table's schema.

    Decimals are rounded half away from zero, but integer columns reject fractional values. For
    invalid rows, `line_text` holds the raw values as JSON.
    """
    require_columns(df, spec.columns)
    casts, faults = _build_casts_and_faults(spec, tuple(df.dtypes))
    return (
        normalise_rows(df.withColumn("_sent", struct("*")).withColumns(casts), spec)
        .withColumn("faults", collect_faults(*faults, *extra_faults))
        .withColumn("line_text", when(~is_valid(), json_values.to_json_line("_sent.*")))
        .drop("_sent")
    )


def validate_json_lines(
    lines: DataFrame, spec: TableSpec, tenants: DataFrame
) -> DataFrame:
    """Parse and validate NDJSON lines, skipping blank lines and comments.

    Numbers may be quoted, symbols are upper-cased and fields outside the schema are ignored.
    """
    line = col("line_text")
    data_lines = lines.filter(~is_blank_or_comment(line))
    records = with_parsed_column_once(
        data_lines, "record", json_values.parse_json_object(line, spec.columns)
    )
    return _validate_records(
        records, _build_parse_plan(spec, _read_json_field), tenants
    )


def validate_csv_records(
    records: DataFrame, spec: TableSpec, tenants: DataFrame
) -> DataFrame:
    """Validate lines whose `record` is a struct of strings, or null if the line is malformed.

    Backups are restored as is: symbols are not upper-cased and integers cannot have a decimal
    point.
    """
    return _validate_records(records, _build_parse_plan(spec, _read_csv_field), tenants)


def explode_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Return one row per rejected line and distinct reason, regardless of which columns failed."""
    reasons = transform("faults", lambda fault: substring_index(fault, ":", 1))
    return rejects.withColumn("reason", explode(array_distinct(reasons)))


def count_rule_violations(
    df: DataFrame, spec: TableSpec, tenants: DataFrame
) -> DataFrame:
    """Count the rows of a fact table that violate each rule, for example after an import.

    When several rows share a key, all but one count as `duplicate_key`.
    """
    violations = dict.fromkeys(
        ("required", "range", "length", "case", "domain"), lit(False)
    )
    for field in spec.fields:
        for reason, condition in _fault_conditions(field, col(field.name)).items():
            violations[reason] |= condition
    violations["unknown_tenant"] = unknown_tenant_fault().isNotNull()
    counts_per_key = (
        with_known_tenant(df, tenants)
        .groupBy(*spec.key)
        .agg(
            count("*").alias("row_count"),
            (count("*") - 1).alias("duplicate_key"),
            *(
                count_if(condition).alias(reason)
                for reason, condition in violations.items()
            ),
        )
    )
    rules = [*violations, "duplicate_key"]
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("row_count", *rules))
    totals = counts_per_key.agg(lit(spec.name).alias("table_name"), *sums)
    return totals.unpivot(["table_name", "row_count"], rules, "rule", "violations")


@cache
def _build_casts_and_faults(
    spec: TableSpec, sent_types: tuple[tuple[str, str], ...]
) -> tuple[dict[str, Column], list[Column]]:
    """Build the cast and fault expressions. Expects the raw values in the `_sent` struct."""
    source_types = dict(sent_types)
    casts = {}
    faults = []
    for field in spec.fields:
        raw = col(field.name)
        if source_types[field.name] != field.type.replace(" ", ""):
            raw = col(f"_sent.{field.name}")
            casts[field.name], fault = _cast_with_fault(
                field, raw, source_types[field.name]
            )
            faults.append(fault)
        faults += _value_faults(field, raw)
    return casts, faults


def _cast_with_fault(
    field: Field, raw: Column, source_type: str
) -> tuple[Column, Column]:
    """Cast `raw` to the field's type, returning the value (null on failure) and its fault."""
    is_integral = field.type in ("int", "bigint")
    if not (is_integral or field.type.startswith(("decimal", "double"))):
        parse = _TIME_READERS.get(field.type) if source_type == "string" else None
        value = parse(raw) if parse else raw.try_cast(field.type)
        is_number = lit(False)
    elif source_type in ("string", "float", "boolean"):
        # Convert floats via their shortest string form, since widening would add spurious digits.
        text = raw.cast("string")
        is_number = spells_whole_number(text) if is_integral else spells_number(text)
        if field.type == "double":
            is_number |= text.isin("NaN", "Infinity", "-Infinity")
        value = when(is_number, try_parse_as(text, field.type))
    else:
        is_number = ~isnan(raw) & (raw % 1 == 0) if is_integral else ~isnan(raw)
        # Spark's cast would clamp the double 2 ** 63 to the maximum bigint.
        in_range = (
            raw < 2.0**63 if is_integral and source_type == "double" else lit(True)
        )
        value = when(is_number & in_range, raw.try_cast(field.type))
    reason = when(is_number, f"range:{field.name}").otherwise(f"type:{field.name}")
    return value, when(raw.isNotNull() & value.isNull(), reason)


def _read_json_field(
    field: Field, member: Column, text: Column
) -> tuple[Column, Column]:
    """Return expressions that extract a JSON field's `text` and check its format for the type."""
    content = json_values.as_text(member)
    is_quoted = json_values.is_string(member)
    if field.type == "string":
        return upper(content) if field.upper_case else content, is_quoted
    matches_format = spells_whole_number if field.type == "bigint" else spells_number
    overflows_double = text.endswith("Infinity") & ~is_quoted
    return content, matches_format(text) | overflows_double


def _read_csv_field(
    field: Field, member: Column, text: Column
) -> tuple[Column, Column]:
    if field.type == "string":
        return member, lit(True)
    matches_format = spells_integer if field.type == "bigint" else spells_number
    return member, matches_format(text)


class _ParsePlan(NamedTuple):
    """Projections that parse a `record` into typed values; each depends on the previous one."""

    texts: dict[str, Column]
    spellings: dict[str, Column]
    values: dict[str, Column]
    faults: Column


@cache
def _build_parse_plan(
    spec: TableSpec, read: Callable[..., tuple[Column, Column]]
) -> _ParsePlan:
    """Build the plan for a table and format. Cached because streams need it every micro-batch."""
    texts = {}
    format_checks = {}
    values = {}
    faults = []
    for field in spec.fields:
        name = field.name
        text = col(f"_text_{name}")
        is_well_formed = col(f"_spelled_{name}")
        value = col(name)
        texts[f"_text_{name}"], format_check = read(field, col(f"record.{name}"), text)
        if field.type in _TIME_READERS:
            values[name] = _TIME_READERS[field.type](text)
            parse_fault = lit(f"type:{name}")
        else:
            format_checks[f"_spelled_{name}"] = format_check
            values[name] = when(is_well_formed, try_parse_as(text, field.type))
            parse_fault = when(is_well_formed, f"range:{name}").otherwise(
                f"type:{name}"
            )
        faults += [
            when(text.isNotNull() & value.isNull(), parse_fault),
            *_value_faults(field, text),
        ]
    # array_compact ends the codegen stage here, keeping the generated code small enough to JIT.
    violations = array_compact(
        array(*faults, unknown_tenant_fault(), tenant_mismatch_fault())
    )
    all_faults = when(col("record").isNull(), lit(["malformed"])).otherwise(violations)
    return _ParsePlan(texts, format_checks, values, all_faults)


def _validate_records(
    records: DataFrame, plan: _ParsePlan, tenants: DataFrame
) -> DataFrame:
    projections = (plan.texts, plan.spellings, plan.values)
    typed = reduce(lambda df, columns: df.withColumns(columns), projections, records)
    return (
        with_known_tenant(typed, tenants)
        .withColumn("faults", plan.faults)
        .withColumn("line_text", when(~is_valid(), col("line_text")))
        .drop("record", "known_tenant", *plan.texts, *plan.spellings)
    )


def _fault_conditions(field: Field, raw: Column) -> dict[str, Column]:
    """Return a field's violation conditions by reason; `raw` is the value before rounding."""
    value = col(field.name)
    conditions = {}
    if field.required:
        conditions["required"] = raw.isNull()
    if field.bounds:
        conditions["range"] = value.isNotNull() & ~raw.try_cast(
            "decimal(38,30)"
        ).between(*field.bounds)
    if field.max_length:
        conditions["length"] = char_length(value) > field.max_length
    if field.upper_case:
        conditions["case"] = value != upper(value)
    if field.allowed:
        conditions["domain"] = ~value.isin(*field.allowed)
    return conditions


def _value_faults(field: Field, raw: Column) -> list[Column]:
    conditions = _fault_conditions(field, raw)
    return [
        when(condition, f"{reason}:{field.name}")
        for reason, condition in conditions.items()
    ]
