"""Display copies of report datasets: Arabic column and status names, receipt text, money and percent strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arabic display names of ledger and report columns.
COLUMN_LABELS = {
    "order_id": "رقم الطلب",
    "platform": "المنصة",
    "account_name": "الحساب",
    "order_date": "تاريخ الطلب",
    "week_number": "رقم الأسبوع",
    "expected_amount": "المبلغ المتوقع",
    "original_collected": "المبلغ الأصلي المحصل",
    "total_collection_fee": "عمولة التحصيل",
    "collected_amount": "صافي المحصل",
    "returned_amount": "المرتجعات",
    "difference": "الفرق (عمولات)",
    "cost": "التكلفة",
    "shipping": "الشحن",
    "commission": "العمولة",
    "tax": "الضريبة",
    "net_profit": "صافي الربح",
    "status": "الحالة",
    "physical_receipt": "الاستلام الفعلي",
    "items_summary": "الأصناف",
    "payment_method": "طريقة الدفع",
    "salla_status": "حالة سلة",
    "last_collection_date": "آخر تحصيل",
    "transaction_count": "عدد الحركات",
    "return_count": "عدد المرتجعات",
}

# Arabic names of the payment and completeness statuses.
STATUS_LABELS = {
    "paid": "مدفوع",
    "unpaid": "غير مدفوع",
    "overpaid": "زيادة في التحصيل",
    "returned": "مرتجع",
    "full": "محصل بالكامل",
    "partial": "محصل جزئياً",
    "uncollected": "غير محصل",
}

# Receipt flag as text: yes / no.
RECEIPT_YES, RECEIPT_NO = "نعم", "لا"
CURRENCY = "ر.س"

# Ledger columns in display order.
LEDGER_DISPLAY_ORDER = [
    "order_id",
    "platform",
    "account_name",
    "order_date",
    "week_number",
    "expected_amount",
    "original_collected",
    "total_collection_fee",
    "collected_amount",
    "returned_amount",
    "difference",
    "cost",
    "shipping",
    "commission",
    "tax",
    "net_profit",
    "status",
    "physical_receipt",
    "physical_receipt_flag",
    "items_summary",
    "payment_method",
    "salla_status",
    "last_collection_date",
    "transaction_count",
    "return_count",
]


def money_text(col: Column) -> Column:
    """'1,234.50 ر.س'."""
    return F.concat(F.format_number(col.cast("double"), 2), F.lit(" " + CURRENCY))


def percent_text(col: Column) -> Column:
    """'51.7%'."""
    return F.concat(F.format_number(col.cast("double"), 1), F.lit("%"))


def status_text(col: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv])
    return F.coalesce(mapping[col], col)


def localise_ledger(ledger: DataFrame) -> DataFrame:
    """The all-orders sheet as displayed, after the snapshot id: fixed column order, Arabic names and statuses, yes/no receipt."""
    shown = ledger.withColumns(
        {
            "status": status_text(F.col("status")),
            "physical_receipt": F.when(F.col("physical_receipt_flag") > 0, RECEIPT_YES).otherwise(RECEIPT_NO),
        }
    ).select("snapshot_id", *LEDGER_DISPLAY_ORDER)
    return shown.withColumnsRenamed({k: v for k, v in COLUMN_LABELS.items() if k in shown.columns})


# Summary card labels, in display order, with the KPI column each shows.
SUMMARY_CARDS = [
    ("إجمالي المبيعات", "total_expected", "money"),
    ("إجمالي المحصل (صافي)", "total_collected", "money"),
    ("عمولات التحصيل", "total_fees", "money"),
    ("إجمالي المرتجعات", "total_returned", "money"),
    ("صافي الربح الإجمالي", "total_net_profit", "money"),
    ("نسبة التحصيل", "collection_rate", "percent"),
]


def localise_summary(kpis: DataFrame) -> DataFrame:
    """Report summary cards as (snapshot, label, text) rows, money with thousands separators and SAR."""
    cards = F.array(
        *[
            F.struct(
                F.lit(i).alias("card"),
                F.lit(label).alias("label"),
                (money_text(F.col(col)) if kind == "money" else percent_text(F.col(col))).alias("text"),
            )
            for i, (label, col, kind) in enumerate(SUMMARY_CARDS, 1)
        ]
    )
    return kpis.select("snapshot_id", F.explode(cards).alias("c")).select("snapshot_id", "c.card", "c.label", "c.text")
