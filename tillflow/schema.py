"""Column names and Spark schemas of the retail tables.

Source columns keep the lower-case names the staging table has; derived
calendar columns keep their mixed-case names (note the lower-case ``o`` in
``TransactionDateonly``), as dashboards built on the warehouse expect them.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER = "customerid"
PRODUCT = "productid"
QUANTITY = "quantity"
PRICE = "price"
TIME = "transactiondate"
PAYMENT = "paymentmethod"
STORE = "storelocation"
CATEGORY = "productcategory"
DISCOUNT = "discountapplied"
TOTAL = "totalamount"

YEAR = "TransactionYear"
MONTH = "TransactionMonth"
DAY = "TransactionDay"
DATE = "TransactionDateonly"

# The ten staging columns in table order.
STAGING_COLUMNS = [CUSTOMER, PRODUCT, QUANTITY, PRICE, TIME, PAYMENT, STORE, CATEGORY, DISCOUNT, TOTAL]
TEXT_COLUMNS = [CUSTOMER, PRODUCT, TIME, PAYMENT, STORE, CATEGORY]

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
SUM_MONEY = T.DecimalType(20, 2)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField(CUSTOMER, T.StringType()),
        T.StructField(PRODUCT, T.StringType()),
        T.StructField(QUANTITY, T.IntegerType()),
        T.StructField(PRICE, MONEY),
        T.StructField(TIME, T.StringType()),
        T.StructField(PAYMENT, T.StringType()),
        T.StructField(STORE, T.StringType()),
        T.StructField(CATEGORY, T.StringType()),
        T.StructField(DISCOUNT, PERCENT),
        T.StructField(TOTAL, MONEY),
    ]
)

# Header text that well-formed landed CSV files start with.
CSV_HEADER = (
    "CustomerID,ProductID,Quantity,Price,TransactionDate,PaymentMethod,"
    "StoreLocation,ProductCategory,DiscountApplied(%),TotalAmount"
)

# Survivor order of deduplication: after the key, the smallest row by these wins.
SURVIVOR_ORDER = [QUANTITY, PRICE, PAYMENT, STORE, CATEGORY, DISCOUNT, TOTAL]
DEDUP_KEY = [CUSTOMER, PRODUCT, TIME]

# Column order of the clean table (transactions_done).
CLEAN_COLUMNS = [CUSTOMER, PRODUCT, QUANTITY, PRICE, PAYMENT, STORE, CATEGORY, DISCOUNT, TOTAL, YEAR, MONTH, DAY, DATE]
FACT_COLUMNS = [CUSTOMER, PRODUCT, QUANTITY, PRICE, DISCOUNT, TOTAL, DATE]
DIM_CUSTOMER_COLUMNS = [CUSTOMER, PAYMENT, STORE]
DIM_PRODUCT_COLUMNS = [PRODUCT, CATEGORY]
DIM_DATE_COLUMNS = [DATE, YEAR, MONTH, DAY]
