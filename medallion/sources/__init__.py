"""Reading and writing tables: raw history, landed payloads, exports, catalog."""
