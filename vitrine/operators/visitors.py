"""What visitors do: their visits, their way to checkout, what brought them and what they choose.

A visitor is a device id; events without one belong to nobody.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.timefns import DEFAULT_UTC_OFFSET, believable, report_date
from vitrine.functions.url import url_host
from vitrine.operators.filters import present, views
from vitrine.operators.options import event_options
from vitrine.operators.reports import CRAWLERS
from vitrine.schema import UNKNOWN
from vitrine.sources.store import materialize

# A visit ends when its device is silent for longer than this.
VISIT_GAP_SECONDS = 1800

# Products of one visitor and day that a task pairs with all others of them.
PAIRED_PRODUCTS = 500

# Event types of the way to a sale, in order.
VIEWED, CARTED, CHECKED_OUT = "view_product_detail", "add_to_cart_action", "checkout"

# Part of a page address that a click on a recommendation leaves.
RECOMMENDED = "itm_source=recommendation"

# Event types in which a visitor picks a value of a product option.
CHOICE_COLLECTIONS = ("select_product_option", "select_product_option_quality")


def visit_starts(blocks: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """The `session_start` of the visit that each `block` of a device belongs to.

    A block is as long as the gap, so a visit never ends inside one. `start` and
    `end` are its first and last event.
    """
    in_order = Window.partitionBy("device_id").orderBy("block")
    silence = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(in_order))
    opens = F.when(F.coalesce(silence > gap_seconds, F.lit(True)), F.col("start"))
    return blocks.withColumn("opens", opens).select(
        "device_id", "block", F.last("opens", ignorenulls=True).over(in_order).alias("session_start")
    )


def visitor_sessions(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit: its first and last event, its extent and where it began.

    Events exactly one gap apart belong to the same visit. Events are first
    summed up in blocks of time as long as the gap, inside which a visit never
    ends. Only these few blocks of a device are put in order, so a device with
    very many events, such as a crawler, is combined in every task.
    """
    block = F.floor(F.unix_seconds("event_ts") / gap_seconds).alias("block")
    product = F.when(present("product_id"), F.col("product_id")).alias("product")
    moment = F.struct("event_ts", "id")
    entry = F.struct(moment.alias("at"), "current_url", "referrer_url", "country")
    first = F.min_by("entry", "entry.at").alias("entry")
    extent = F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")
    single = events.where(present("device_id")).select(
        "device_id", block, product, F.col("event_ts").alias("start"), F.col("event_ts").alias("end"), F.lit(1).alias("events"), entry.alias("entry")
    )
    seen = materialize(single.groupBy("device_id", "block", "product").agg(*extent, first))
    blocks = seen.groupBy("device_id", "block").agg(*extent)
    return (
        seen.join(visit_starts(blocks, gap_seconds), ["device_id", "block"])
        .groupBy("device_id", "session_start")
        .agg(F.max("end").alias("session_end"), F.sum("events").alias("events"), F.count_distinct("product").alias("products"), first)
        .select(
            "device_id",
            "session_start",
            "session_end",
            "events",
            "products",
            F.col("entry.current_url").alias("entry_url"),
            F.col("entry.referrer_url").alias("entry_referrer"),
            F.col("entry.country").alias("country"),
        )
    )


def visitor_funnel(events: DataFrame) -> DataFrame:
    """Per first day and country: visitors, and how many viewed, then carted, then checked out.

    A device counts once in each country. Only the earliest and latest time of
    each step is gathered per visitor, so a busy device is combined in every
    task. `events` is read twice and should be a stored table.
    """
    visitor = ["device_id", "country"]
    known = events.where(present("device_id"))
    moment = F.struct("event_ts", "id")

    def at(step: str) -> F.Column:
        return F.when(F.col("collection") == step, moment)

    visitors = known.groupBy(*visitor).agg(
        F.min_by("event_date", moment).alias("first_date"),
        F.min(at(VIEWED)).alias("first_view"),
        F.max(at(CARTED)).alias("last_cart"),
        F.max(at(CHECKED_OUT)).alias("last_checkout"),
    )
    # A cart event between the first view and the last checkout completes the way.
    buyers = visitors.where(F.col("first_view") < F.col("last_checkout"))
    complete = (
        known.where(F.col("collection") == CARTED)
        .select(*visitor, moment.alias("cart"))
        .join(buyers, visitor)
        .where((F.col("first_view") < F.col("cart")) & (F.col("cart") < F.col("last_checkout")))
        .select(*visitor, F.lit(1).alias("complete"))
        .distinct()
    )
    return (
        visitors.join(complete, visitor, "left")
        .groupBy("first_date", "country")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count("first_view").alias("viewed"),
            F.count(F.when(F.col("first_view") < F.col("last_cart"), 1)).alias("carted"),
            F.count("complete").alias("checked_out"),
        )
    )


def related_products(events: DataFrame, most: int = 10) -> DataFrame:
    """For every product, the `most` others that most visitors viewed on the same day.

    Crawlers are left out. Two products meet once for each visitor and day. The
    products of one visitor and day are dealt to parts of bounded size, and
    every part is paired with all of them in a task of its own, so a busy
    device is spread over many tasks.
    """
    people = present("device_id") & present("product_id") & ~F.coalesce(F.col("user_agent").rlike(CRAWLERS), F.lit(False))
    visit = ["device_id", "event_date"]
    interests = materialize(events.where(people).select(*visit, "product_id").distinct())
    sizes = interests.groupBy(*visit).agg(F.ceil(F.count("*") / PAIRED_PRODUCTS).cast("int").alias("parts"))
    dealt = interests.join(sizes.where(F.col("parts") > 1), visit, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    others = dealt.select(*visit, F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"), F.col("product_id").alias("other"))
    each_part = dealt.select(*visit, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "product_id")
    met = each_part.join(others, [*visit, "part"]).where(F.col("product_id") < F.col("other"))
    counts = met.groupBy("product_id", "other").agg(F.count("*").alias("visits"))
    both = F.array(F.struct("product_id", F.col("other").alias("related_product_id")),
                   F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("related_product_id")))
    directed = counts.select(F.explode(both).alias("pair"), "visits").select("pair.*", "visits")
    order = Window.partitionBy("product_id").orderBy(F.desc("visits"), "related_product_id")
    ranked = directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("product_id", "rank", "related_product_id", "visits")


def checkout_sources(events: DataFrame) -> DataFrame:
    """Arrivals from each outside host, and the checkouts of visitors it brought last.

    Checkouts without a known device or an earlier arrival count for 'Unknown'.
    Only arrivals and checkouts are sorted by device, and events without a
    device are spread by their id.
    """
    referrer = url_host(F.col("referrer_url"))
    steps = events.select(
        "id",
        "event_ts",
        "device_id",
        F.when(~referrer.eqNullSafe(url_host(F.col("current_url"))), referrer).alias("arrived_from"),
        F.coalesce(F.col("collection") == CHECKED_OUT, F.lit(False)).alias("is_checkout"),
    ).where(F.col("arrived_from").isNotNull() | F.col("is_checkout"))
    stranger = F.when(~present("device_id"), F.col("id"))
    so_far = (
        Window.partitionBy("device_id", stranger)
        .orderBy("event_ts", "id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.when(present("device_id"), F.last("arrived_from", ignorenulls=True).over(so_far))
    credited = steps.withColumn("credited", F.when(F.col("is_checkout"), F.coalesce(latest, F.lit(UNKNOWN))))
    both = F.array(
        F.struct(F.col("arrived_from").alias("source"), F.lit(1).alias("arrival"), F.lit(0).alias("checkout")),
        F.struct(F.col("credited").alias("source"), F.lit(0).alias("arrival"), F.lit(1).alias("checkout")),
    )
    return (
        credited.select(F.inline(both))
        .where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("arrival").alias("arrivals"), F.sum("checkout").alias("checkouts"))
    )


def recommendation_results(events: DataFrame) -> DataFrame:
    """Per product: views, those reached through a recommendation, carts, and carts that followed such a view.

    A cart event is credited to its visitor's latest view of the product before
    it. Events of one visitor and product are put in order hour by hour; only
    the last view of each hour is carried on, so a busy device is spread over
    many tasks.
    """
    query = F.regexp_extract("current_url", r"^[^?]*\?([^#]*)", 1)
    marked = F.concat(F.lit("&"), query, F.lit("&")).contains(f"&{RECOMMENDED}&")
    is_view = F.col("collection") == VIEWED
    steps = materialize(
        events.where(F.col("collection").isin(VIEWED, CARTED) & present("product_id")).select(
            "product_id", "device_id", "event_ts", "id", is_view.alias("is_view"), F.expr("unix_seconds(event_ts) div 3600").alias("hour"),
            F.when(is_view, F.coalesce(marked, F.lit(False))).alias("recommended"),
        )
    )
    pair = ["device_id", "product_id"]
    known = steps.where(present("device_id"))
    last_view = F.max(F.when(F.col("is_view"), F.struct("event_ts", "id", "recommended")))["recommended"]
    earlier = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy(*pair, "hour").agg(last_view.alias("last")).select(
        *pair, "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried")
    )
    so_far = Window.partitionBy(*pair, "hour").orderBy("event_ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    credited = (
        known.withColumn("latest", F.last("recommended", ignorenulls=True).over(so_far))
        .where(~F.col("is_view"))
        .join(carried, [*pair, "hour"])
        .where(F.coalesce("latest", "carried"))
        .groupBy("product_id")
        .agg(F.count("*").alias("recommended_carts"))
    )
    totals = steps.groupBy("product_id").agg(
        F.count_if("is_view").alias("views"), F.count_if("recommended").alias("recommended_views"), F.count_if(~F.col("is_view")).alias("carts")
    )
    return totals.join(credited, "product_id", "left").select(
        "product_id", "views", "recommended_views", "carts", F.coalesce("recommended_carts", F.lit(0)).cast("bigint").alias("recommended_carts")
    )


def visitor_retention(events: DataFrame, utc_offset: str = DEFAULT_UTC_OFFSET) -> DataFrame:
    """For the visitors of each first day, how many came back so many days later.

    Events are reduced to the days of each visitor before anything is put in
    order, so a busy device weighs no more than the days it was seen on.
    """
    date = report_date(F.col("time_stamp"), utc_offset)
    days = events.where(present("device_id") & believable(F.col("time_stamp"))).select("device_id", date.alias("event_date")).distinct()
    since = days.withColumn("first_date", F.min("event_date").over(Window.partitionBy("device_id")))
    counts = since.groupBy("first_date", F.date_diff("event_date", "first_date").alias("days_after")).agg(F.count("*").alias("visitors"))
    # All visitors of a first day are there on day 0, which has the most.
    everyone = F.max("visitors").over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("visitors") / everyone)


def product_option_choices(events: DataFrame) -> DataFrame:
    """How often each value of a product's option was chosen, and its share of that option's choices."""
    named = ("product_id", "option_label", "value_label")
    options = event_options(views(events, CHOICE_COLLECTIONS), "id", "product_id")
    complete = present(named[0]) & present(named[1]) & present(named[2])
    counts = (
        options.where(complete)
        .select("id", *named)
        .distinct()
        .groupBy(*named)
        .agg(F.count(F.lit(1)).alias("choices"))
    )
    total = F.sum("choices").over(Window.partitionBy("product_id", "option_label"))
    return counts.withColumn("share", F.col("choices") / total)
