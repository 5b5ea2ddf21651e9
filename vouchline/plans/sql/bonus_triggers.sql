SELECT 'bonus:' || referral_bonus_id AS event_key,
       'bonus' AS kind,
       driver_id AS recipient_id,
       if(type = 'godfather', 'bonus_referrer', 'bonus_referred') AS campaign_id,
       to_json({campaign_id: campaign_id, recipients: [{external_user_id: driver_id}]})::VARCHAR AS payload
FROM $owed_legs
WHERE is_kept
