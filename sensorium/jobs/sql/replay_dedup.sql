SELECT DISTINCT * FROM sensor_messages
