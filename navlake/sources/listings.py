"""Directory listings turned into file manifests.

The publisher exposes its files through HTML index pages (register snapshots,
monthly quote files, yearly quote archives) and a plain-text listing of the
rate folder. Saved pages land in the ``listings`` table; these jobs parse all
pages at once with regular expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.expressions import parse_minute_timestamp

#: Per HTML page source: the prefix a listed data file's row text starts with,
#: and the length of the file name at the start of that text.
HTML_SOURCES = {
    "register": ("inf_cadastral_fi_", 29),
    "daily": ("inf_diario_fi_", 24),
    "daily_hist": ("inf_diario_fi_", 22),
}

#: Source of the plain-text rate folder listing, and the suffix of rate files.
RATE_SOURCE = "rates"
RATE_SUFFIX = ".txt"

#: Minute-precision modification time that follows the file name in a row.
LISTED_AT_LENGTH = 16

#: HTML character entities that directory pages use, with their characters.
NAMED_ENTITIES = {
    "&nbsp;": "\u00a0",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
}


#: A numeric character reference behind its ``&#``: decimal, or hexadecimal after an x.
_NUMERIC = r"(?:[0-9]{1,6}|[xX][0-9a-fA-F]{1,5});"


def _numeric_character(piece):
    """The piece with the number at its start replaced by its character; an ampersand stays escaped."""
    number = F.regexp_extract(piece, r"^([^;]*);", 1)
    digits = F.when(number.rlike("^[xX]"), F.substring(number, 2, 5)).otherwise(F.conv(number, 10, 16))
    code = F.conv(digits, 16, 10).cast("int")
    character = F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")
    decoded = F.when(code == ord("&"), "&amp;").when((code == 0) | code.between(0xD800, 0xDFFF), "\ufffd").otherwise(character)
    return F.concat(decoded, F.regexp_replace(piece, r"^[^;]*;", ""))


def _decode_entities(c):
    pieces = F.split(c, f"&#(?={_NUMERIC})")
    later = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), _numeric_character)
    c = F.concat(pieces[0], F.array_join(later, ""))
    for entity, char in NAMED_ENTITIES.items():
        c = F.replace(c, F.lit(entity), F.lit(char))
    # the ampersand last, so an escaped entity is not decoded twice
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def _row_texts(body):
    """Text of each row of the first table of a page, in page order."""
    table = F.regexp_extract(body, r"(?is)<table\b[^>]*>(.*?)(?:</table\s*>|$)", 1)
    pieces = F.split(table, r"(?i)<tr\b[^>]*>")
    rows = F.slice(pieces, F.lit(2), F.size(pieces))

    def row_text(piece):
        row = F.regexp_replace(piece, r"(?is)</tr\s*>.*$", "")
        cells = F.regexp_extract_all(row, F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)(?=</t[dh]\s*>|<t[dh]\b|$)"), 1)
        text = F.array_join(cells, "")
        return _decode_entities(F.regexp_replace(text, r"<[^>]*>", ""))

    return F.transform(rows, row_text)


def listing_manifest(listings: DataFrame, sources: dict | None = None) -> DataFrame:
    """Listed register and quote files with their modification times.

    Returns ``listing_id, source, fetched_at, position, file_name, listed_at``:
    one row per table row whose text starts with the source's prefix;
    ``position`` numbers kept rows from 1 in page order and ``listed_at`` is
    NULL when the 16 characters after the name are not ``yyyy-MM-dd HH:mm``.
    """
    sources = sources or HTML_SOURCES
    prefix = F.lit(None).cast("string")
    name_len = F.lit(None).cast("int")
    for src, (pre, length) in sources.items():
        prefix = F.when(F.col("source") == src, F.lit(pre)).otherwise(prefix)
        name_len = F.when(F.col("source") == src, F.lit(length)).otherwise(name_len)
    rows = (
        listings.where(F.col("source").isin(*sources.keys()))
        .select("listing_id", "source", "fetched_at",
                prefix.alias("_prefix"), name_len.alias("_len"),
                F.posexplode(_row_texts(F.col("body"))).alias("_pos", "_text"))
        .where(F.col("_text").startswith(F.col("_prefix")))
    )
    by_page = Window.partitionBy("listing_id").orderBy("_pos")
    return rows.select(
        "listing_id", "source", "fetched_at",
        F.row_number().over(by_page).cast("int").alias("position"),
        F.substring(F.col("_text"), F.lit(1), F.col("_len")).alias("file_name"),
        parse_minute_timestamp(
            F.substring(F.col("_text"), F.col("_len") + 1, F.lit(LISTED_AT_LENGTH))).alias("listed_at"),
    )


def rate_listing_manifest(listings: DataFrame, source: str = RATE_SOURCE,
                          suffix: str = RATE_SUFFIX) -> DataFrame:
    """Rate file names of plain-text listings: ``listing_id, fetched_at, position, file_name``.

    The body is split on white space and the tokens ending in the suffix are
    kept, numbered from 1 in order.
    """
    tokens = (
        listings.where(F.col("source") == source)
        .select("listing_id", "fetched_at",
                F.posexplode(F.split(F.col("body"), r"[ \t\r\n]+")).alias("_pos", "file_name"))
        .where(F.col("file_name").endswith(suffix))
    )
    by_page = Window.partitionBy("listing_id").orderBy("_pos")
    return tokens.select(
        "listing_id", "fetched_at",
        F.row_number().over(by_page).cast("int").alias("position"),
        "file_name",
    )


def newest_listing(manifest: DataFrame, listings: DataFrame, source: str) -> DataFrame:
    """Manifest rows of the page of ``source`` fetched last (the highest listing id on a tie).

    The page is chosen from the listings, so a newest page that lists no file gives no rows.
    """
    last = listings.where(F.col("source") == source).agg(F.max(F.struct("fetched_at", "listing_id")).alias("_last")) \
        .select(F.col("_last.listing_id").alias("_lid"))
    return manifest.join(last, manifest.listing_id == last._lid, "left_semi")


def latest_listed_file(manifest: DataFrame) -> DataFrame:
    """Per page, the listed file modified last (lowest position on a tie).

    Pages whose rows all lack a modification time give no row.
    Returns ``listing_id, fetched_at, file_name, listed_at``.
    """
    best = (
        manifest.where(F.col("listed_at").isNotNull())
        .groupBy("listing_id")
        .agg(F.max(F.struct(F.col("listed_at"), (-F.col("position")).alias("neg_pos"),
                            F.col("fetched_at"), F.col("file_name"))).alias("_b"))
    )
    return best.select("listing_id", F.col("_b.fetched_at").alias("fetched_at"),
                       F.col("_b.file_name").alias("file_name"), F.col("_b.listed_at").alias("listed_at"))


#: Equivalent DuckDB SQL (over a ``listings`` view) of :func:`listing_manifest`, used by the tests.
LISTING_MANIFEST_SQL = r"""
SELECT listing_id, source, fetched_at,
       CAST(row_number() OVER (PARTITION BY listing_id ORDER BY pos) AS INTEGER) AS position,
       substr(txt, 1, name_len) AS file_name,
       CASE WHEN regexp_full_match(substr(txt, name_len + 1, 16), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(substr(txt, name_len + 1, 16), '%Y-%m-%d %H:%M') END AS listed_at
FROM (
  SELECT listing_id, source, fetched_at, name_len, prefix, pos,
         replace(replace(replace(replace(replace(replace(replace(
           regexp_replace(array_to_string(regexp_extract_all(tr, '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1), ''),
                          '<[^>]*>', '', 'g'),
           '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''),
           '&amp;', '&') AS txt
  FROM (
    SELECT listing_id, source, fetched_at,
           CASE source WHEN 'register' THEN 29 WHEN 'daily' THEN 24 ELSE 22 END AS name_len,
           CASE source WHEN 'register' THEN 'inf_cadastral_fi_' ELSE 'inf_diario_fi_' END AS prefix,
           unnest(trs) AS tr, generate_subscripts(trs, 1) AS pos
    FROM (SELECT *, regexp_extract_all(regexp_extract(body, '(?is)<table[^>]*>(.*?)</table>', 1),
                                       '(?is)<tr[^>]*>(.*?)</tr>', 1) AS trs
          FROM listings WHERE source IN ('register', 'daily', 'daily_hist'))
  )
) WHERE starts_with(txt, prefix)
"""

#: Equivalent DuckDB SQL of :func:`rate_listing_manifest`.
RATE_LISTING_MANIFEST_SQL = r"""
SELECT listing_id, fetched_at,
       CAST(row_number() OVER (PARTITION BY listing_id ORDER BY pos) AS INTEGER) AS position, file_name
FROM (SELECT listing_id, fetched_at, unnest(toks) AS file_name, generate_subscripts(toks, 1) AS pos
      FROM (SELECT *, regexp_split_to_array(body, '[ \t\r\n]+') AS toks FROM listings WHERE source = 'rates'))
WHERE ends_with(file_name, '.txt')
"""

#: Equivalent DuckDB SQL of :func:`latest_listed_file` over the register pages.
LATEST_REGISTER_FILE_SQL = f"""
SELECT listing_id, fetched_at, file_name, listed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY listed_at DESC, position) AS rk
  FROM ({LISTING_MANIFEST_SQL}) WHERE source = 'register' AND listed_at IS NOT NULL)
WHERE rk = 1
"""
