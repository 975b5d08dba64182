"""Sources and sinks: stored tables, the location list, the topic, the weather
API and relational databases."""
