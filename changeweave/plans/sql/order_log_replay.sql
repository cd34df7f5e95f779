-- Every distinct record of the order log (no start or end offsets given).
SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM order_log
