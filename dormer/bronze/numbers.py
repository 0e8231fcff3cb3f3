"""Casting of delivered string fields to the numeric types that the cleaning step expects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField

from dormer import schemas
from dormer.functions.parsing import parse_decimal, parse_integer

_NUMERIC_FIELDS = [
    field for field in schemas.RAW_LISTINGS if isinstance(field.dataType, NumericType)
]


def cast_numeric_fields(lines: DataFrame) -> DataFrame:
    """Cast the numeric fields, counting non-blank values that fail to parse in `bad_numbers`.

    Price and listing date remain strings because they are parsed by the cleaning rules.
    """
    numeric_cols = [field.name for field in _NUMERIC_FIELDS]
    typed = lines.withColumns(
        {f"_typed_{field.name}": _number(field) for field in _NUMERIC_FIELDS}
    )
    parse_error_flags = (
        f"IF(trim({name}) != '' AND _typed_{name} IS NULL, 1, 0)"
        for name in numeric_cols
    )
    return typed.selectExpr(
        *(
            f"_typed_{name} AS {name}" if name in numeric_cols else name
            for name in lines.columns
        ),
        f"{' + '.join(parse_error_flags)} AS bad_numbers",
    )


def parse_listings(lines: DataFrame) -> DataFrame:
    """Drop malformed lines and return the 16 typed fields plus `bad_numbers`."""
    well_formed = lines.filter(F.isnull("corrupt_line"))
    return cast_numeric_fields(well_formed.selectExpr(*schemas.DELIVERED_FIELDS))


def _number(field: StructField) -> Column:
    if field.dataType == DoubleType():
        return parse_decimal(field.name)
    return parse_integer(field.name, field.dataType.simpleString())
