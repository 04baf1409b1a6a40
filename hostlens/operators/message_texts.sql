-- Message records projected to their position and their key and value as text.
SELECT topic, kafka_partition, kafka_offset, CAST(key AS VARCHAR) AS key, CAST(value AS VARCHAR) AS value
FROM messages
