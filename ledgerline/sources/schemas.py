"""Declared column types of the raw inputs.

Schemas are DDL strings, accepted by ``DataFrameReader.schema``. Reading CSV
extracts with them avoids an inference pass over the
whole file and keeps types stable from run to run.
"""

from __future__ import annotations

SHOP_ORDERS = (
    "OrderID bigint, CustomerID bigint, ProductID bigint, OrderDate date, "
    "Quantity int, NetAmount decimal(18,2), Status string, ShippingState string, "
    "PaymentMethod string"
)

SHOP_CUSTOMERS = (
    "CustomerID bigint, FirstName string, LastName string, Email string, "
    "Gender string, Age int, City string, State string, CustomerSegment string, "
    "RegistrationDate string, IsActive string"
)

SHOP_PRODUCTS = (
    "ProductID bigint, ProductName string, Category string, Brand string, "
    "Status string, UnitPrice decimal(18,2)"
)

RETAIL_SALES = (
    "SaleID bigint, SaleDate date, Year int, Month int, ProductName string, "
    "Category string, Region string, SalesRep string, CustomerSegment string, "
    "Status string, Quantity int, NetAmount decimal(18,2), Discount_Pct int"
)

SALES_VERSIONS = (
    "ChangeID bigint, SaleID bigint, StoreCode string, Quantity int, "
    "Amount decimal(18,2), Status string, Note string, UpdatedAt timestamp_ntz, "
    "CommittedAt timestamp_ntz"
)

LOAD_MARKS = "TableName string, LastLoadedAt timestamp_ntz"

BY_NAME = {
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "retail_sales": RETAIL_SALES,
    "sales_versions": SALES_VERSIONS,
    "load_marks": LOAD_MARKS,
}
