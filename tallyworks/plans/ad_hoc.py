"""Ad hoc SQL queries for cases the predefined plans do not cover."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.warehouse import read_table, list_tables


def sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query, registering each warehouse table it mentions as a temp view of the same name."""
    for table_name in list_tables(spark, warehouse_dir):
        if table_name.lower() in query.lower():
            read_table(spark, warehouse_dir, table_name).createOrReplaceTempView(
                table_name
            )
    return spark.sql(query)
