"""mercato: a Spark-native warehouse and analytics suite for a marketplace's order data.

Raw extracts (orders, lines, payments, reviews, customers, sellers, products,
geolocation, marketing leads, closed deals, category names) and landed REST
responses (exchange rates, public holidays, daily weather) are cleaned into a
silver layer, modelled into a gold star schema, and queried by a suite of
sales, delivery, payment, review, seller, funnel and context reports.

Layout:

* ``functions`` - column expressions (cleaning, calendar, rounding, lookups).
* ``sources``   - readers for raw extracts and API payloads.
* ``operators`` - reusable DataFrame operators (latest-per-key, surrogate keys,
  shares, quality checks, atomic table replacement).
* ``plans``     - the silver, gold, analysis and quality builds.
* ``streaming`` - Structured Streaming variants of the incremental loads.
* ``jobs``      - one ``(spark, source_dir) -> DataFrame`` entry point per report.
"""

__version__ = "0.1.0"
