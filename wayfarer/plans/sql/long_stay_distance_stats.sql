-- Distance statistics of stays of three nights or more, customers from AK left out; every year kept.
SELECT Year,
       avg(CASE WHEN LengthOfStay > 2 AND CustomerState <> 'AK' THEN DistanceTraveled END) AS AvgDist,
       max(CASE WHEN LengthOfStay > 2 AND CustomerState <> 'AK' THEN DistanceTraveled END) AS MaxDist,
       min(CASE WHEN LengthOfStay > 2 AND CustomerState <> 'AK' THEN DistanceTraveled END) AS MinDist,
       stddev_samp(CASE WHEN LengthOfStay > 2 AND CustomerState <> 'AK' THEN DistanceTraveled END) AS StddevDist
FROM cleaned GROUP BY Year
