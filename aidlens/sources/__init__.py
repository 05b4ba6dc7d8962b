"""Readers and writers: declared raw schemas, headed text export and import, spreadsheet workbooks."""
