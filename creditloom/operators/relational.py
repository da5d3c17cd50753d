"""Generic DataFrame transformations shared by the credit-risk operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, row_number, split, struct
from pyspark.sql.types import StructType


def enforce_schema(
    df: DataFrame, schema: StructType, also: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns in ``schema``, passing through those in ``also``. Failed casts become null.

    Strings are cast to int via double, so that ``6.0`` parses as 6.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}

    def cast(name: str, dtype: str) -> str:
        value = (
            f"try_cast(`{name}` AS double)"
            if name in string_cols and dtype == "int"
            else f"`{name}`"
        )
        return f"try_cast({value} AS {dtype}) AS `{name}`"

    return df.selectExpr(
        *[cast(field.name, field.dataType.simpleString()) for field in schema],
        *map(quoted, also),
    )


def quoted(name: str) -> str:
    return f"`{name}`"


def map_doubles(df: DataFrame, template: str) -> DataFrame:
    """Apply a SQL expression template to every double column, with ``{0}`` as the column placeholder."""
    columns = [(quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *[
            f"{template.format(name)} {name}" if dtype == "double" else name
            for name, dtype in columns
        ]
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables with the same columns, recording each row's source in the leading column ``tag_col``."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the greatest row per key, comparing ``order_by`` and then the other columns, with nulls lowest.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*").select(*df.columns)


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns of any type into one array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def melt_numbers(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``position`` (the index in ``value_cols``) and ``value``, keeping nulls.

    An index is faster to shuffle and compare than a name; :func:`column_name_at_position` recovers the name.
    """
    return df.select(
        *id_cols, posexplode(double_array(value_cols)).alias("position", "value")
    )


def column_name_at_position(columns: Sequence[str]) -> Column:
    """Map a melted row's ``position`` back to its column name."""
    return split(lit(",".join(columns)), ",")[col("position")]
