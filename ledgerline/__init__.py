"""ledgerline: a PySpark warehouse for CRM and ERP sales feeds.

Raw feeds are loaded into bronze tables, cleaned into audited silver tables
and published as a gold star schema; diagnostics, history, incremental merges,
streaming ingestion and sales reports are built on the same DataFrame plans.
Runnable jobs live in :mod:`ledgerline.jobs`.
"""
