"""What invoices charge, hold and were paid, over tables that need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import MONEY, line_revenue
from cadenza.sources.buckets import save_buckets
from cadenza.sources.store import Store


def open_balances(invoices: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices that are not paid exactly, with the value of their lines.

    A line stored more than once counts once; payments count as stored.  A
    positive ``open_amount`` is still owed, a negative one was paid too much.
    Invoices without a total can't be settled and have none.  Columns:
    invoice_id, customer_id, total, line_total, paid, open_amount.
    """
    none = F.lit(0)
    sold = lines.distinct().groupBy("invoice_id").agg(F.sum(line_revenue()).alias("line_total"))
    paid = payments.groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    return (
        invoices.select("invoice_id", "customer_id", "total")
        .join(sold, "invoice_id", "left").join(paid, "invoice_id", "left")
        .withColumns({"line_total": F.coalesce("line_total", none).cast(MONEY), "paid": F.coalesce("paid", none).cast(MONEY)})
        .withColumn("open_amount", (F.col("total") - F.col("paid")).cast(MONEY))
        .where("open_amount is null or open_amount <> 0")
    )


def bucketed_store(store: Store, database: str = "cadenza_buckets", buckets: int | None = None) -> DataFrame:
    """Save invoices, their lines and payments bucketed by invoice, and report
    the open balances from there: three large tables meet without a shuffle.

    ``buckets`` is by default the session's number of shuffle partitions, which
    suits the size of the lines.  Columns as in :func:`open_balances`.
    """
    buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    saved = [save_buckets(store.table(name), database, f"{name}_{buckets}", "invoice_id", buckets) for name in ("invoice", "invoice_line", "payment")]
    return open_balances(*saved)
