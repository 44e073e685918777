"""Input table schemas, their raw file formats, and the order of the ranking features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A typed column and its header name in the raw file."""

    name: str
    type: str
    header: str


@dataclass(frozen=True)
class Table:
    """An input table's schema and the format of its delimited source file."""

    name: str
    file_name: str
    separator: str
    fields: tuple[Field, ...]
    required: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


# Header names, file names and separators match the shop's log export.
QUERY_ID = Field("query_id", "bigint", "queryId")
SESSION_ID = Field("session_id", "bigint", "sessionId")
USER_ID = Field("user_id", "bigint", "userId")
ITEM_ID = Field("item_id", "bigint", "itemId")
CATEGORY_ID = Field("category_id", "bigint", "categoryId")
ORDER_NUMBER = Field("order_number", "bigint", "ordernumber")
DURATION = Field("duration", "bigint", "duration")
TIMEFRAME = Field("timeframe", "bigint", "timeframe")
EVENT_DATE = Field("event_date", "date", "eventdate")
SEARCH_TOKENS = Field("search_tokens", "string", "searchstring.tokens")
RESULT_ITEMS = Field("result_items", "string", "items")
IS_TEST = Field("is_test", "boolean", "is.test")
PRICE_LOG2 = Field("price_log2", "double", "pricelog2")
NAME_TOKENS = Field("name_tokens", "string", "product.name.tokens")
QNDCG = Field("qndcg", "double", "qndcg")

SEARCHES = Table(
    name="search_queries",
    file_name="train-queries.csv",
    separator=";",
    fields=(
        QUERY_ID,
        SESSION_ID,
        DURATION,
        EVENT_DATE,
        SEARCH_TOKENS,
        RESULT_ITEMS,
        IS_TEST,
    ),
    required=(QUERY_ID,),
)
CLICKS = Table(
    name="search_clicks",
    file_name="train-clicks.csv",
    separator=";",
    fields=(QUERY_ID, TIMEFRAME, ITEM_ID),
    required=(QUERY_ID, TIMEFRAME, ITEM_ID),
)
VIEWS = Table(
    name="item_views",
    file_name="train-item-views.csv",
    separator=";",
    fields=(SESSION_ID, USER_ID, ITEM_ID, TIMEFRAME, EVENT_DATE),
    required=(ITEM_ID, TIMEFRAME),
)
PURCHASES = Table(
    name="purchases",
    file_name="train-purchases.csv",
    separator=";",
    fields=(SESSION_ID, USER_ID, TIMEFRAME, EVENT_DATE, ORDER_NUMBER, ITEM_ID),
    required=(TIMEFRAME, ITEM_ID),
)
PRODUCTS = Table(
    name="products",
    file_name="products.csv",
    separator=";",
    fields=(ITEM_ID, PRICE_LOG2, NAME_TOKENS),
    required=(ITEM_ID,),
)
CATEGORIES = Table(
    name="product_categories",
    file_name="product-categories.csv",
    separator=";",
    fields=(ITEM_ID, CATEGORY_ID),
    required=(ITEM_ID, CATEGORY_ID),
)
QUALITY = Table(
    name="query_quality",
    file_name="ndcg_test.csv",
    separator=",",
    fields=(QUERY_ID, QNDCG),
    required=(QUERY_ID,),
)

# Must match the field order of SearchLog.
TABLES = (SEARCHES, CLICKS, VIEWS, PURCHASES, PRODUCTS, CATEGORIES, QUALITY)

# Null marker used in raw files. Empty fields are also treated as null.
MISSING = "NA"

# The ranking features. Trained rankers reference them by their 1-based index in this order.
FEATURES = (
    "rank_score",
    "rank_size",
    "item_view_count",
    "item_click_count",
    "item_purchase_count",
    "item_mean_rank",
    "item_max_rank",
    "item_min_rank",
    "item_median_rank",
    "price_log2",
    "jaccard",
    "price_max",
    "price_min",
    "price_median",
    "price_mean",
    "price_range",
    "relative_price",
    "category_share",
    "term_item_clicks",
    "item_unique_viewers",
    "attributed_viewers",
    "attributed_buyers",
    "term_avg_ndcg",
    "term_avg_duration",
    "item_viewed_rank",
    "product_name_size",
    "query_size",
    "session_queries",
    "session_avg_ndcg",
    "session_avg_duration",
)


@dataclass(frozen=True)
class SearchLog:
    """The seven input DataFrames of the feature job, from any Spark source."""

    searches: DataFrame
    clicks: DataFrame
    views: DataFrame
    purchases: DataFrame
    products: DataFrame
    categories: DataFrame
    quality: DataFrame


class InputError(ValueError):
    """Raised when missing or inconsistent input files prevent a correct result."""
