"""Sources and sinks: tables, message-queue records, text files, sockets, JDBC."""
