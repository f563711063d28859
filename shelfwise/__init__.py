"""shelfwise: marketplace listing price analytics as Spark DataFrame operators.

The package turns daily shop-search snapshots into cleaned listings, a star schema,
daily price series, analytical answers, data-quality reports and per-series price
forecasts. Every operator takes and returns DataFrames so that Catalyst plans the
whole chain; only the per-series model fit runs Python on the executors.

Layout:
    functions/  column expressions shared by the operators (rounding, keys, URL parts)
    sources/    readers and writers: tables, search responses, lake loads, exports
    operators/  cleaning, marts, analytics, insights, profiling, checks, table tools, forecasting
    plans/      end-to-end jobs that read a folder of tables and return one result each
    streaming/  the incremental file-stream load of landed listings
"""

__version__ = "0.1.0"
