"""adtrail: a PySpark engine for auditing mobile e-commerce ad campaigns.

It loads the attribution tool's install and in-app order exports and the shop's CRM
invoice list, cleans and deduplicates them (silver), checks every order against the
campaign's attribution, geography, currency, article and time-zone rules, reconciles
orders with invoices in a star schema (gold), and reports data quality, rejection
reasons, revenue and the install-to-invoiced-order funnel. Everything is a DataFrame
transformation that Catalyst plans and Spark runs across the cluster.
"""

from adtrail.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
