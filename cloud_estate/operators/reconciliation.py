"""Profile and compare tables with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from cloud_estate.functions.times import MICROSECOND_TIMESTAMP_OPTIONS

_LOSSLESS_JSON_OPTIONS = {
    **MICROSECOND_TIMESTAMP_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def unmatched_rows(left: DataFrame, right: DataFrame) -> int:
    """Count the rows on either side with no match on the other, matching duplicates one-to-one.

    Nulls compare equal and map entry order is ignored. Only a hash of each row is
    shuffled. If the column names or types differ, all rows count as unmatched.
    """
    if left.dtypes != right.dtypes:
        return left.count() + right.count()

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        row_json = F.to_json(
            _canonicalize_maps(F.struct("*"), df.schema), _LOSSLESS_JSON_OPTIONS
        )
        return df.select(
            F.unhex(F.sha2(row_json, 256)).alias("digest"), F.lit(sign).alias("side")
        )

    grouped_by_hash = hash_rows(left, 1).union(hash_rows(right, -1)).groupBy("digest")
    return (
        grouped_by_hash.agg(F.abs(F.sum("side")).alias("spare"))
        .agg(F.sum("spare"))
        .first()[0]
        or 0
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return column_name, position, row_count, null_count and total_size for each column.

    Size is measured in code points for strings and entries for arrays and maps; otherwise it is null.
    """
    column_stats = []
    for position, field in enumerate(df.schema):
        column = F.col(f"c{position}")
        total_size = F.lit(None)
        if isinstance(field.dataType, StringType | ArrayType | MapType):
            value_size = (
                F.length(column)
                if isinstance(field.dataType, StringType)
                else F.size(column)
            )
            total_size = F.coalesce(
                F.sum(F.when(column.isNotNull(), value_size)), F.lit(0)
            )
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.count("*").alias("row_count"),
                F.count_if(column.isNull()).alias("null_count"),
                total_size.cast("long").alias("total_size"),
            )
        )
    renamed_df = df.toDF(*[f"c{position}" for position in range(len(column_stats))])
    return renamed_df.agg(F.array(*column_stats).alias("figures")).select(
        F.inline("figures")
    )


def _canonicalize_maps(column: Column, data_type: DataType) -> Column:
    """Recursively replace every map in the column with a sorted array of its entries."""
    if "map<" not in data_type.simpleString():
        return column
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(
            _canonicalize_maps(F.map_entries(column), ArrayType(entry_type))
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            column, lambda item: _canonicalize_maps(item, data_type.elementType)
        )
    fields = [
        _canonicalize_maps(column[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(column.isNotNull(), F.struct(*fields))
