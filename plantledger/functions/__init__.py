"""Column expressions that use only Spark built-ins and are independent of time zone and ANSI mode.

The text, parsing, decimal and date functions take column names and each pass a single SQL
expression to Spark. A load applies them to about 150 columns, and building those expression trees
node by node would take thousands of JVM calls.
"""
