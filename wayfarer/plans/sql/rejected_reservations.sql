-- Export lines that cleaning drops, with the first check they fail.
WITH r AS (
    SELECT HistoricalReservationID, SourceFile, Year,
           CASE WHEN OrderNumber IS NULL THEN 'order_number'
                WHEN FacilityID IS NULL THEN 'facility_id'
                WHEN FacilityLongitude IS NULL OR FacilityLatitude IS NULL THEN 'facility_location'
                WHEN CustomerZIP IS NULL THEN 'customer_zip'
                WHEN CustomerState IS NULL THEN 'customer_state'
                WHEN StartDate IS NULL THEN 'start_date'
                WHEN EndDate IS NULL THEN 'end_date'
                WHEN NOT (LengthOfStay < 17) THEN 'stay_length' END AS reason
    FROM typed_lines
)
SELECT * FROM r WHERE reason IS NOT NULL
