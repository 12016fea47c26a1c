"""Accounts: current plan and churn status, counts, listing, search, paging, name lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf
from recurra.functions.frames import with_one_row

DEFAULT_PAGE_SIZE = 25
MAX_PAGE_SIZE = 100


def page_bounds(page: int | None = 1, page_size: int | None = DEFAULT_PAGE_SIZE) -> tuple[int, int]:
    """Clamp paging input: page at least 1, size 1..100 (25 when not given)."""
    page = max(1, int(page or 1))
    size = DEFAULT_PAGE_SIZE if page_size is None else min(MAX_PAGE_SIZE, max(1, int(page_size)))
    return page, size


def current_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Each company's current subscription: latest ``start_date``, then highest ``id``.

    A map-side partial ``max`` of a struct per company, so no window sort and no
    single hot task even when one company has many rows.
    """
    latest = subscriptions.groupBy("company_id").agg(
        F.max(
            F.struct(
                "start_date",
                F.col("id").alias("subscription_id"),
                "plan_name",
                "status",
                "mrr_amount",
                "end_date",
            )
        ).alias("s")
    )
    return latest.select("company_id", "s.*")


def account_state(companies: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """One row per company with its current subscription fields and churn flag.

    Columns: company_id, has_subscription, plan_name, status, mrr_amount, end_date,
    is_churned. Subscriptions of unknown companies are ignored.
    """
    as_of = AsOf.of(as_of)
    current = current_subscriptions(subscriptions)
    joined = companies.select(F.col("id").alias("company_id")).join(current, "company_id", "left")
    churned = (F.col("status") == "canceled") & F.col("end_date").isNotNull() & (F.col("end_date") <= F.lit(as_of.day))
    return joined.select(
        "company_id",
        F.col("subscription_id").isNotNull().alias("has_subscription"),
        F.coalesce("plan_name", F.lit("none")).alias("plan_name"),
        F.coalesce("status", F.lit("none")).alias("status"),
        F.coalesce("mrr_amount", F.lit(0).cast("decimal(10,2)")).alias("mrr_amount"),
        "end_date",
        F.coalesce(churned, F.lit(False)).alias("is_churned"),
    )


def account_status(companies: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Current plan, status and MRR per company, with ``is_churned``."""
    return account_state(companies, subscriptions, as_of).select(
        "company_id", "plan_name", "status", "mrr_amount", "is_churned"
    )


def company_counts(companies: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Total, active and churned accounts."""
    state = account_state(companies, subscriptions, as_of)
    return state.agg(
        F.count(F.lit(1)).alias("total_companies"),
        F.count_if(~F.col("is_churned")).alias("active_companies"),
        F.count_if(F.col("is_churned")).alias("churned_companies"),
    )


def _page(df: DataFrame, order_col: str, page: int, size: int) -> DataFrame:
    """Rows ``size * (page - 1) + 1`` .. ``size * page`` in ``order_col`` order (a top-k plan)."""
    return df.orderBy(order_col).offset(size * (page - 1)).limit(size)


def company_list(
    companies: DataFrame,
    subscriptions: DataFrame,
    plan_tier: str = "",
    industry: str = "",
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Accounts with optional exact plan and industry filters, current MRR, one page by id."""
    page, size = page_bounds(page, page_size)
    listed = companies
    if plan_tier:
        listed = listed.where(F.col("plan_tier") == F.lit(plan_tier))
    if industry:
        listed = listed.where(F.col("industry") == F.lit(industry))
    total = listed.agg(F.count(F.lit(1)).alias("total"))
    rows = _page(listed.select("id", "name", "industry", "plan_tier", "customer_stage"), "id", page, size)
    mrr = current_subscriptions(subscriptions).select(F.col("company_id").alias("id"), "mrr_amount")
    out = rows.join(mrr, "id", "left").select(
        "id",
        "name",
        "industry",
        "plan_tier",
        "customer_stage",
        F.coalesce("mrr_amount", F.lit(0).cast("decimal(10,2)")).alias("mrr"),
    )
    return with_one_row(out, total).orderBy("id")


def name_filter(name_col: str, q: str | None):
    """Predicate: the lower-cased name contains the trimmed, lower-cased query literally."""
    text = (q or "").strip()
    if not text:
        return None
    return F.lower(F.col(name_col)).contains(F.lower(F.lit(text)))


def name_search(companies: DataFrame, q: str | None = "") -> DataFrame:
    """Companies whose name contains ``q`` ignoring case; a blank ``q`` keeps all."""
    predicate = name_filter("name", q)
    rows = companies if predicate is None else companies.where(predicate)
    return rows.select(F.col("id").alias("company_id"), "name")


def paginate(companies: DataFrame, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of companies by id, with position, total and page count."""
    page, size = page_bounds(page, page_size)
    start = size * (page - 1)
    totals = companies.agg(F.count(F.lit(1)).alias("total")).withColumn(
        "pages", F.greatest(F.lit(1).cast("long"), F.ceil(F.col("total") / F.lit(size)).cast("long"))
    )
    rows = _page(companies.select(F.col("id").alias("company_id"), "name"), "company_id", page, size)
    # At most one page (<= 100 rows) reaches this window.
    numbered = rows.withColumn(
        "position", (F.row_number().over(Window.orderBy("company_id")) + F.lit(start)).cast("long")
    )
    return with_one_row(numbered, totals).select("company_id", "name", "position", "total", "pages")


#: Texts up to this length are looked up among all pieces of the names; longer ones by their first characters of this length.
START = 3

# Most wildcard patterns without a three-character literal run broadcast at once.
LOOSE_BROADCAST_LIMIT = 50_000


def _pieces(length: int) -> Column:
    """All different pieces of ``lname`` with ``length`` characters (none when it is shorter)."""
    at = F.sequence(F.lit(1), F.length("lname") - length + 1)
    return F.array_distinct(
        F.when(F.length("lname") >= length, F.transform(at, lambda i: F.substring("lname", i, length))).otherwise(F.array())
    )


def names_containing(names: DataFrame, texts: DataFrame) -> DataFrame:
    """(text, id, lname) for every name that contains one of the distinct ``texts`` of ``START`` characters or more.

    Where a name holds the first characters of some texts, its pieces of those texts' lengths
    are joined with the texts as wholes, so a common name part meets only texts that it equals.
    """
    lengths = texts.groupBy(F.left("text", F.lit(START)).alias("start")).agg(F.collect_set(F.length("text")).alias("lengths"))
    at = F.sequence(F.lit(1), F.length("lname") - START + 1)
    starts = names.where(F.length("lname") >= START).select("id", "lname", F.explode(at).alias("at"))
    pieces = (
        starts.withColumn("start", F.substring("lname", F.col("at"), F.lit(START)))
        .join(lengths, "start")
        .select("id", "lname", "at", F.explode("lengths").alias("length"))
        .where(F.col("at") + F.col("length") - 1 <= F.length("lname"))
        .select("id", "lname", F.substring("lname", F.col("at"), F.col("length")).alias("text"))
    )
    return pieces.join(texts, "text").distinct()


def _pattern_matches(names: DataFrame, misses: DataFrame) -> DataFrame:
    """(query, id) with the lowest id for every match of ``'%' + lq + '%'``, without blind pairing.

    A query without wildcards inside matches the names that contain it, so it meets one row
    of an index from pieces of names to their lowest id. A query with wildcards is checked
    with ``LIKE`` against the names that contain its rarest literal run; only patterns
    without a run of three characters are matched against all names, broadcast in buckets
    of bounded size.
    """
    special = "[%_]"
    # The pattern begins and ends with % in any case.
    rows = misses.withColumn("lq", F.regexp_replace("lq", "^%+|%+$", "")).withColumn("wild", F.col("lq").rlike(special))
    plain, wildcard = rows.where(~F.col("wild")), rows.where(F.col("wild"))
    length = F.length("lq")

    found = [plain.where(length == 0).crossJoin(F.broadcast(names.agg(F.min("id").alias("id")))).select("query", "id")]
    for n in range(1, START):
        index = names.select("id", F.explode(_pieces(n)).alias("lq")).groupBy("lq").agg(F.min("id").alias("id"))
        found.append(plain.where(length == n).join(index, "lq").select("query", "id"))

    runs = wildcard.select("query", "lq", F.filter(F.split("lq", special), lambda run: F.length(run) >= START).alias("runs"))
    anchored = runs.where(F.size("runs") > 0).select("query", "lq", F.explode("runs").alias("text"))
    long_plain = plain.where(length >= START).select("query", F.col("lq").alias("text"))
    containing = names_containing(names, long_plain.select("text").union(anchored.select("text")).distinct())
    index = containing.groupBy("text").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("names"))
    found.append(long_plain.join(index, "text").select("query", "id"))
    # A run that no name contains has no rank here and rules the pattern out.
    rarest = F.min_by("text", F.struct(F.coalesce("names", F.lit(0)), "text")).alias("text")
    chosen = anchored.join(index, "text", "left").groupBy("query", "lq").agg(rarest)
    # A backslash is text, not an escape.
    like = F.like("lname", F.concat(F.lit("%"), F.replace("lq", F.lit("\\"), F.lit("\\\\")), F.lit("%")))
    found.append(chosen.join(containing, "text").where(like).select("query", "id"))
    loose = runs.where(F.size("runs") == 0).select("query", "lq")
    # These patterns have no run to join on, so each is matched against every
    # name. They are broadcast in hash buckets of about LOOSE_BROADCAST_LIMIT
    # patterns, so no broadcast grows with the number of such patterns.
    buckets = max(1, -(-loose.count() // LOOSE_BROADCAST_LIMIT))
    for b in range(buckets):
        part = loose if buckets == 1 else loose.where(F.pmod(F.xxhash64("query"), F.lit(buckets)) == b)
        found.append(names.join(F.broadcast(part), on=like).select("query", "id"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def resolve_companies(companies: DataFrame, queries: DataFrame, query_col: str = "query") -> DataFrame:
    """Resolve typed names to company ids: exact (ignoring case) first, else ILIKE ``%q%``.

    The lowest id wins in both steps. Exact matches are an equi-join on the
    lower-cased name; the misses go through :func:`_pattern_matches`.
    """
    q = queries.select(F.col(query_col).alias("query")).where(F.col("query").isNotNull()).distinct()
    # Accounts that share a name count once, by their lowest id.
    names = companies.where(F.col("name").isNotNull()).groupBy(F.lower("name").alias("lname")).agg(F.min("id").alias("id"))
    exact = q.withColumn("lname", F.lower("query")).join(names, "lname").select("query", F.col("id").alias("exact_id"))
    misses = q.join(exact, "query", "left_anti").withColumn("lq", F.lower("query"))
    pattern = _pattern_matches(names, misses).groupBy("query").agg(F.min("id").alias("pattern_id"))

    out = q.join(exact, "query", "left").join(pattern, "query", "left")
    company_id = F.coalesce("exact_id", "pattern_id")
    return out.select(
        "query",
        company_id.alias("company_id"),
        company_id.isNotNull().alias("found"),
        F.when(F.col("exact_id").isNotNull(), "exact")
        .when(F.col("pattern_id").isNotNull(), "pattern")
        .otherwise("none")
        .alias("match_kind"),
    )
