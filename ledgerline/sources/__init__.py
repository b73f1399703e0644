"""Sources and sinks: feed readers, landed-record parsing and warehouse storage."""
