"""The ad log layout: 85 positional fields, with their Spark types.

The order is the order of fields in a raw log line and of columns in the
typed log. Fields typed ``int`` or ``double`` hold codes, flags and prices;
every other field is a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of the ad log, in line order (field 0 first).
LOG_FIELDS = (
    "sessionid", "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid",
    "sdkversion", "adplatformkey", "putinmodeltype", "requestmode", "adprice",
    "adppprice", "requestdate", "ip", "appid", "appname",
    "uuid", "device", "client", "osversion", "density",
    "pw", "ph", "long", "lat", "provincename",
    "cityname", "ispid", "ispname", "networkmannerid", "networkmannername",
    "iseffective", "isbilling", "adspacetype", "adspacetypename", "devicetype",
    "processnode", "apptype", "district", "paymode", "isbid",
    "bidprice", "winprice", "iswin", "cur", "rate",
    "cnywinprice", "imei", "mac", "idfa", "openudid",
    "androidid", "rtbprovince", "rtbcity", "rtbdistrict", "rtbstreet",
    "storeurl", "realip", "isqualityapp", "bidfloor", "aw",
    "ah", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
    "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
    "androididsha1", "uuidunknow", "userid", "iptype", "initbidprice",
    "adpayment", "agentrate", "lomarkrate", "adxrate", "title",
    "keywords", "tagid", "callbackdate", "channelid", "mediatype",
)

# Fields stored as 32-bit integers.
INT_FIELDS = frozenset({
    "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid", "putinmodeltype",
    "requestmode", "client", "pw", "ph", "ispid", "networkmannerid", "iseffective",
    "isbilling", "adspacetype", "devicetype", "processnode", "apptype", "paymode",
    "isbid", "iswin", "isqualityapp", "aw", "ah", "iptype", "mediatype",
})

# Fields stored as doubles (prices and rates).
DOUBLE_FIELDS = frozenset({
    "adprice", "adppprice", "bidprice", "winprice", "rate", "cnywinprice", "bidfloor",
    "initbidprice", "adpayment", "agentrate", "lomarkrate", "adxrate",
})

NUM_FIELDS = len(LOG_FIELDS)

# Some writers named the longitude column ``longT``; the canonical name is ``long``.
LEGACY_NAMES = {"longT": "long"}


def field_type(name: str) -> T.DataType:
    """The Spark type of a log field."""
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    return T.StringType()


def type_name(name: str) -> str:
    """'int', 'double' or 'string' for a log field."""
    if name in INT_FIELDS:
        return "int"
    if name in DOUBLE_FIELDS:
        return "double"
    return "string"


LOG_SCHEMA = T.StructType([T.StructField(n, field_type(n), True) for n in LOG_FIELDS])

# For reading files of any writer: the layout and the legacy column names.
ANY_LOG_SCHEMA = T.StructType([*LOG_SCHEMA.fields, *(T.StructField(old, field_type(new), True) for old, new in LEGACY_NAMES.items())])

NUMERIC_FIELDS = tuple(n for n in LOG_FIELDS if n in INT_FIELDS or n in DOUBLE_FIELDS)
STRING_FIELDS = tuple(n for n in LOG_FIELDS if n not in INT_FIELDS and n not in DOUBLE_FIELDS)

# Device id columns in priority order with the prefix each id gets; the
# first id present on a row is its primary id.
DEVICE_ID_COLUMNS = (
    ("imei", "IM:"), ("idfa", "DF:"), ("mac", "MC:"), ("androidid", "AD:"), ("openudid", "OU:"),
    ("imeimd5", "IMM:"), ("idfamd5", "DFM:"), ("macmd5", "MCM:"), ("androididmd5", "ADM:"),
    ("openudidmd5", "OUM:"),
    ("imeisha1", "IMS:"), ("idfasha1", "DFS:"), ("macsha1", "MCS:"), ("androididsha1", "ADS:"),
    ("openudidsha1", "OUS:"),
)

AREA_KEYS = ("provincename", "cityname")

NUM_FIELDS_SET = frozenset(NUMERIC_FIELDS)
