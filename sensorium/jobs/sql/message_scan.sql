SELECT * FROM sensor_messages
