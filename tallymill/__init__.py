"""Batch and streaming Spark jobs for logs, cell tables, text indexes, file trees and spend reports."""

__version__ = "0.1.0"
