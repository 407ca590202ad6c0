"""Field paths, types and column names for the session export and the external report."""

from dataclasses import dataclass
from enum import Enum

SPLITS = ("train", "test")

JSON_COLUMNS = ("device", "geo_network", "totals", "traffic_source")
SCALAR_COLUMNS = (
    "channel_grouping",
    "visit_date",
    "full_visitor_id",
    "session_id",
    "visit_id",
    "visit_number",
    "visit_start_time",
)


class JsonFieldType(Enum):
    """The value type of a JSON leaf field. Numbers are encoded as JSON strings."""

    TEXT = "text"
    FLAG = "flag"
    NUMBER = "number"


@dataclass(frozen=True)
class JsonField:
    """A leaf field in a JSON column. Its dot-separated path is the column name followed by the nested keys."""

    path: str
    kind: JsonFieldType = JsonFieldType.TEXT

    @property
    def cell(self) -> str:
        return self.path.split(".")[0]

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(self.path.split(".")[1:])


# Documented JSON fields, keyed by output column name. Exports may contain additional fields.
JSON_FIELDS = {
    "browser": JsonField("device.browser"),
    "operating_system": JsonField("device.operatingSystem"),
    "device_category": JsonField("device.deviceCategory"),
    "is_mobile": JsonField("device.isMobile", JsonFieldType.FLAG),
    "continent": JsonField("geo_network.continent"),
    "sub_continent": JsonField("geo_network.subContinent"),
    "country": JsonField("geo_network.country"),
    "region": JsonField("geo_network.region"),
    "metro": JsonField("geo_network.metro"),
    "city": JsonField("geo_network.city"),
    "network_domain": JsonField("geo_network.networkDomain"),
    "hits": JsonField("totals.hits", JsonFieldType.NUMBER),
    "pageviews": JsonField("totals.pageviews", JsonFieldType.NUMBER),
    "bounces": JsonField("totals.bounces", JsonFieldType.NUMBER),
    "new_visits": JsonField("totals.newVisits", JsonFieldType.NUMBER),
    "revenue": JsonField("totals.transactionRevenue", JsonFieldType.NUMBER),
    "campaign": JsonField("traffic_source.campaign"),
    "source": JsonField("traffic_source.source"),
    "medium": JsonField("traffic_source.medium"),
    "keyword": JsonField("traffic_source.keyword"),
    "referral_path": JsonField("traffic_source.referralPath"),
    "ad_content": JsonField("traffic_source.adContent"),
    "is_true_direct": JsonField("traffic_source.isTrueDirect", JsonFieldType.FLAG),
    "page": JsonField("traffic_source.adwordsClickInfo.page"),
    "slot": JsonField("traffic_source.adwordsClickInfo.slot"),
    "gcl_id": JsonField("traffic_source.adwordsClickInfo.gclId"),
    "ad_network_type": JsonField("traffic_source.adwordsClickInfo.adNetworkType"),
    "is_video_ad": JsonField(
        "traffic_source.adwordsClickInfo.isVideoAd", JsonFieldType.FLAG
    ),
}

# Columns that are label-encoded before modelling.
CATEGORICAL_COLUMNS = (
    "channel_grouping",
    "browser",
    "device_category",
    "operating_system",
    "city",
    "continent",
    "country",
    "metro",
    "network_domain",
    "region",
    "sub_continent",
    "ad_content",
    "ad_network_type",
    "gcl_id",
    "page",
    "slot",
    "is_video_ad",
    "campaign",
    "keyword",
    "medium",
    "referral_path",
    "source",
    "is_true_direct",
)
COUNTER_COLUMNS = ("hits", "pageviews", "bounces", "new_visits")

# The external report's columns after the client id, in file order.
MEASURE_COLUMNS = (
    "session_count",
    "avg_session_duration",
    "bounce_rate",
    "report_revenue",
    "transaction_count",
    "goal_conversion_rate",
)

# Placeholders for missing values in encoding dictionaries and human-readable reports, respectively.
MISSING_CATEGORY = "nan"
NOT_AVAILABLE = "N/A"


def get_display_name(column: str) -> str:
    """Return the name shown in reports: the last key for a JSON field, otherwise the column name."""
    return JSON_FIELDS[column].keys[-1] if column in JSON_FIELDS else column
