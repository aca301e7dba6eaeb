"""Product mix, pricing and product-level rank comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baristat.functions.calendar import hour_of_time, month_start
from baristat.functions.measures import MONEY, lines, revenue, rows, units
from baristat.functions.numeric import round_ratio, scaled_integer
from baristat.functions.product_names import cup_size
from baristat.operators.summarize import dated, summarize
from baristat.plans.analyses import revenue_vs_frequency_rank

STORE = "store_location"


def revenue_frequency_rank_gap(sales: DataFrame) -> DataFrame:
    """How far each product type's frequency rank sits from its revenue rank, per store.

    A positive gap means the type earns more than its frequency suggests.
    """
    ranks = revenue_vs_frequency_rank(sales)
    return ranks.select(
        STORE,
        "product_category",
        "product_type",
        "rank_sales_revenue",
        "rank_sales_count",
        (F.col("rank_sales_count") - F.col("rank_sales_revenue")).alias("rank_gap"),
    )


def products_strong_on_both_ranks(sales: DataFrame, k: int = 5) -> DataFrame:
    """Product types ranked within the top ``k`` of their store on revenue and on frequency."""
    ranks = revenue_vs_frequency_rank(sales)
    return ranks.where((F.col("rank_sales_revenue") <= k) & (F.col("rank_sales_count") <= k))


def store_product_mix(sales: DataFrame) -> DataFrame:
    """Each category's share of each store's revenue."""
    per_category = summarize(sales, [STORE, "product_category"], {"revenue": revenue()})
    store_total = F.sum("revenue").over(Window.partitionBy(STORE))
    return per_category.select(
        STORE,
        "product_category",
        "revenue",
        round_ratio(
            scaled_integer(F.col("revenue"), 4), scaled_integer(store_total, 2)
        ).alias("revenue_share_pct"),
    )


def store_size_mix(sales: DataFrame) -> DataFrame:
    """Cup sizes sold per store and product type, with each size's share of the type's units.

    A store that sells more units per record may sell larger cups or more cups
    per line; this separates the two. Only rows whose product name ends in a cup
    size count. ``lines`` counts rows, ``units`` sums quantities,
    ``units_share_pct`` is the size's units over all sized units of the store
    and type in percent, and ``units_per_line`` is units over lines. The share
    window runs over the aggregated rows (at most three per store and type).
    """
    sized = sales.select(
        STORE,
        "product_type",
        cup_size(F.col("product_detail")).alias("cup_size"),
        "transaction_qty",
        "unit_price",
    ).where(F.col("cup_size").isNotNull())
    per_size = summarize(
        sized,
        [STORE, "product_type", "cup_size"],
        {"lines": rows(), "units": units(), "revenue": revenue()},
    )
    type_units = F.sum("units").over(Window.partitionBy(STORE, "product_type"))
    return per_size.select(
        STORE,
        "product_type",
        "cup_size",
        "lines",
        "units",
        "revenue",
        round_ratio(F.col("units") * F.lit(100), type_units).alias("units_share_pct"),
        round_ratio(F.col("units"), F.col("lines")).alias("units_per_line"),
    )


def store_quantity_drivers(sales: DataFrame) -> DataFrame:
    """Units per line of each product in each store against the same product chain-wide.

    Shows which products a store sells in larger quantities per line. Only rows
    with a quantity count: ``lines`` counts them and ``units`` sums them per
    store and product. ``chain_units_per_line`` is the product's rate over all
    stores, and ``extra_units`` is ``units - lines * chain rate``: the units the
    store sold beyond what the chain's rate gives for its lines (negative when
    below). Both chain sums are windows over the aggregated rows, one per store
    and product.
    """
    with_qty = sales.where(F.col("transaction_qty").isNotNull())
    keys = ["product_type", "product_detail"]
    per_product = summarize(with_qty, [STORE, *keys], {"lines": rows(), "units": units()})
    chain = Window.partitionBy(*keys)
    chain_lines = F.sum("lines").over(chain)
    chain_units = F.sum("units").over(chain)
    return per_product.select(
        STORE,
        *keys,
        "lines",
        "units",
        round_ratio(F.col("units"), F.col("lines")).alias("units_per_line"),
        round_ratio(chain_units, chain_lines).alias("chain_units_per_line"),
        round_ratio(
            F.col("units") * chain_lines - F.col("lines") * chain_units, chain_lines
        ).alias("extra_units"),
    )


def store_value_drivers(sales: DataFrame) -> DataFrame:
    """Why a store's mean row value differs from the chain's: product mix, prices or quantities.

    The mix effect is what the store's choice of products would change if each row
    were worth the chain's mean for its product. The price effect is what its
    units cost more than at the chain's revenue per unit. The rest comes from
    larger or smaller quantities, so the three add up to the difference. Rows
    without a price or a quantity don't count. Cup sizes are products of their own.
    """
    known = sales.where("unit_price is not null and transaction_qty is not null")
    sold = summarize(known, ["store_id", "product_id"], {"records": rows(), "units": units(), "revenue": revenue()})
    chain = lambda name: F.sum(name).over(Window.partitionBy("product_id")).cast("double")
    usual_value = F.col("records") * chain("revenue") / chain("records")
    usual_price = F.when(chain("units") > 0, F.col("revenue") - F.col("units") * chain("revenue") / chain("units"))
    stores = summarize(
        sold.withColumns({"usual_value": usual_value, "dearer": F.coalesce(usual_price, F.lit(0.0))}),
        ["store_id"],
        {name: F.sum(name) for name in ("records", "revenue", "usual_value", "dearer")},
    )
    everything = lambda name: F.sum(name).over(Window.partitionBy()).cast("double")
    effects = stores.select(
        "store_id",
        "records",
        (F.col("revenue").cast("double") / F.col("records")).alias("avg_record_value"),
        (everything("revenue") / everything("records")).alias("chain_avg_record_value"),
        (F.col("usual_value") / F.col("records")).alias("usual_value"),
        (F.col("dearer") / F.col("records")).alias("price_effect"),
    )
    return effects.select(
        "store_id",
        "records",
        "avg_record_value",
        "chain_avg_record_value",
        (F.col("avg_record_value") - F.col("chain_avg_record_value")).alias("difference"),
        (F.col("usual_value") - F.col("chain_avg_record_value")).alias("mix_effect"),
        "price_effect",
        (F.col("avg_record_value") - F.col("usual_value") - F.col("price_effect")).alias("quantity_effect"),
    )


def store_product_pricing(sales: DataFrame) -> DataFrame:
    """Realised revenue per unit and the price range of each product in each store."""
    priced = sales.where(F.col("unit_price").isNotNull() & F.col("transaction_qty").isNotNull())
    per_product = summarize(
        priced,
        [STORE, "product_category", "product_detail"],
        {
            "revenue": revenue(),
            "units": units(),
            "min_price": F.min("unit_price"),
            "max_price": F.max("unit_price"),
        },
    )
    return per_product.select(
        STORE,
        "product_category",
        "product_detail",
        "revenue",
        "units",
        round_ratio(scaled_integer(F.col("revenue"), 2), F.col("units") * F.lit(100)).alias(
            "revenue_per_unit"
        ),
        "min_price",
        "max_price",
    )


def price_points_per_product(sales: DataFrame) -> DataFrame:
    """Every price each product sold at, with rows, first and last date and stores."""
    return summarize(
        sales.where(F.col("unit_price").isNotNull()),
        ["product_id", "unit_price"],
        {
            "lines": rows(),
            "first_date": F.min("transaction_date"),
            "last_date": F.max("transaction_date"),
            "stores": F.count_distinct("store_id"),
        },
    )


def price_changes(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The days on which a product's price changed: a new price came in after an old one went.

    Among rows with a price and a date, and leaving out zero prices (free
    lines), a price first seen on day D marks a change when some other price of
    the product was last seen before D. A price merely first sold a little
    after the product's first day, while all earlier prices stay in use, is a
    price already on the list, not a change. One row per (product, change date)
    with the sorted new prices. Built from one row per product and price, so
    the window over a product is as small as its price list.

    ``by`` names columns that split the product further, such as the store:
    each (store, product) then has its own price history and change days.
    Rows with a NULL in a ``by`` column are left out.
    """
    d = F.col("transaction_date")
    keys = [*by, "product_id"]
    kept = (F.col("unit_price") > 0) & d.isNotNull()
    for k in by:
        kept = kept & F.col(k).isNotNull()
    points = (
        sales.where(kept)
        .groupBy(*keys, "unit_price")
        .agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    )
    earliest_retired = F.min("last_date").over(Window.partitionBy(*keys))
    new = points.select("*", earliest_retired.alias("_earliest_last")).where(
        F.col("_earliest_last") < F.col("first_date")
    )
    return new.groupBy(*keys, F.col("first_date").alias("change_date")).agg(
        F.sort_array(F.collect_list("unit_price")).alias("new_prices")
    )


def price_rise_response(
    sales: DataFrame, weeks: int = 4, by: tuple[str, ...] = ()
) -> DataFrame:
    """Units and records per product in each of the ``weeks`` weeks before and after a price change.

    Weeks are counted from the change date: ``week_offset`` -1 is the seven days
    before it, 0 the change day and the six after. ``units`` sums quantities,
    ``lines`` counts rows and ``records`` the distinct transaction ids of the
    product in that week; a week without sales has no row. With ``by`` (for
    example the store) changes are found and counted within each group.

    Each change is expanded into the days of its window (``14 * weeks`` rows per
    change), and the rows are joined to it on (product, date): an equality join
    that spreads a product over its days instead of a range join per product.
    The change table is small (a few rows per product), so size-based planning
    broadcasts it; otherwise both sides shuffle on (product, date).
    """
    span = 7 * weeks
    keys = [*by, "product_id"]
    window_days = price_changes(sales, by).select(
        *keys,
        "change_date",
        "new_prices",
        F.explode(F.sequence(F.lit(-span), F.lit(span - 1))).alias("_day"),
    )
    window_days = window_days.select(
        *keys,
        "change_date",
        "new_prices",
        F.date_add("change_date", F.col("_day")).alias("transaction_date"),
        F.floor(F.col("_day") / F.lit(7)).cast("int").alias("week_offset"),
    )
    rows_in = sales.where(F.col("transaction_date").isNotNull()).select(
        *keys, "transaction_date", "transaction_id", "transaction_qty"
    )
    joined = rows_in.join(window_days, [*keys, "transaction_date"], "inner")
    weekly = summarize(
        joined,
        [*keys, "change_date", "new_prices", "week_offset"],
        {"units": units(), "lines": rows(), "records": F.count_distinct("transaction_id")},
    )
    return weekly.select(
        *keys,
        "change_date",
        "new_prices",
        "week_offset",
        F.date_add("change_date", F.col("week_offset") * F.lit(7)).alias("week_start"),
        "units",
        "lines",
        "records",
    )


def detail_names_across_categories(sales: DataFrame) -> DataFrame:
    """Product names found under two or more categories, with those categories.

    Pre-aggregates to (name, category) pairs first, so the category list of a
    name is bounded by the number of categories, not by its rows.
    """
    pairs = summarize(sales, ["product_detail", "product_category"], {"n": rows()})
    per_name = summarize(
        pairs,
        ["product_detail"],
        {
            "categories": F.sort_array(F.collect_list("product_category")),
            "category_count": F.count(F.lit(1)).cast("int"),
            "lines": F.sum("n"),
        },
    )
    return per_name.where(F.col("category_count") >= 2)


def store_month_category_cube(sales: DataFrame) -> DataFrame:
    """Revenue by store, calendar month and category with every subtotal and a grand total.

    Level 0 is store x month x category, 1 store x month, 2 store, 3 the grand
    total. The rows are summed once; ``rollup`` adds up those exact sums.
    """
    month = month_start(F.col("transaction_date")).alias("month_start")
    cells = summarize(dated(sales), [STORE, month, "product_category"], {"revenue": revenue()})
    cube = cells.rollup(STORE, "month_start", "product_category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 0)
        .when(F.col("_gid") == 1, 1)
        .when(F.col("_gid") == 3, 2)
        .otherwise(3)
    )
    return cube.select(
        level.cast("int").alias("level"), STORE, "month_start", "product_category", "revenue"
    )


def product_lifecycle(sales: DataFrame) -> DataFrame:
    """When each product first and last sold, on how many days and in how many stores.

    Rows are first reduced to product x store x date, so the two distinct counts
    work on a summary bounded by catalogue x stores x calendar.
    """
    cells = summarize(sales, ["product_id", "store_id", "transaction_date"], {"n": rows()})
    return summarize(
        cells,
        ["product_id"],
        {
            "first_date": F.min("transaction_date"),
            "last_date": F.max("transaction_date"),
            "active_days": F.count_distinct("transaction_date"),
            "stores": F.count_distinct("store_id"),
            "lines": F.sum("n"),
        },
    )


def hourly_category_mix(sales: DataFrame) -> DataFrame:
    """Rows with an id and revenue per hour of day and product category."""
    hour = hour_of_time(F.col("transaction_time"))
    return summarize(
        sales.where(hour.isNotNull()),
        [hour.alias("hour"), "product_category"],
        {"records": lines(), "revenue": revenue()},
    )
