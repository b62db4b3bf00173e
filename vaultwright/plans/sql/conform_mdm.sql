-- Customer master data in the declared column order, unchanged.
SELECT user_id, legal_type, district, registered_at, billing_mode, is_vip FROM mdm_user
