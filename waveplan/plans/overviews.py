"""Output columns for jobs on very wide tables. The stored tables always contain all columns."""

DIRECTORY_USERS = """
    object_guid user_principal_name sam_account_name distinguished_name canonical_name cn display_name
    given_name surname enabled employee_id employee_number department company city country
    physical_delivery_office_name notes mail mail_nickname proxy_addresses member_of target_address
    alt_recipient deliver_and_redirect home_mdb legacy_exchange_dn ms_ds_consistency_guid ms_exch_mailbox_guid
    ms_exch_archive_guid ms_exch_recipient_display_type ms_exch_recipient_type_details
    ms_exch_remote_recipient_type ms_exch_version ms_exch_usage_location ms_exch_when_mailbox_created
    account_expiration_date last_logon_date when_created when_changed extension_attribute1
    ms_exch_hide_from_address_lists extension_attribute2 ms_exch_policies_excluded
    ms_exch_extension_custom_attribute1 source_organization expected_immutable_id
""".split()

MASTER_USERS = """
    object_guid id source_organization expected_immutable_id user_principal_name sam_account_name
    distinguished_name canonical_name cn display_name given_name surname enabled employee_id employee_number
    department company city country physical_delivery_office_name notes mail mail_nickname proxy_addresses
    member_of target_address alt_recipient deliver_and_redirect home_mdb legacy_exchange_dn
    ms_ds_consistency_guid ms_exch_mailbox_guid ms_exch_archive_guid ms_exch_recipient_display_type
    ms_exch_recipient_type_details ms_exch_remote_recipient_type ms_exch_version ms_exch_usage_location
    ms_exch_when_mailbox_created account_expiration_date last_logon_date when_created when_changed
    extension_attribute1 ms_exch_hide_from_address_lists extension_attribute2 ms_exch_policies_excluded
    ms_exch_extension_custom_attribute1
""".split()

RECIPIENTS = """
    guid primary_smtp_address recipient_type recipient_type_details exchange_guid archive_guid
    external_directory_object_id object_identity object_name mail_alias display_name distinguished_name
    sam_account_name organizational_unit department office email_addresses home_database archive_database
    server_name mailbox_move_status mailbox_move_batch_name usage_location when_created when_created_utc
    when_changed when_changed_utc when_mailbox_created litigation_hold_enabled resource_type custom_attribute1
    custom_attribute2 extension_custom_attribute1 hidden_from_address_lists_enabled first_name last_name company
    city country_or_region phone manager notes database_name external_email_address managed_by
    has_active_sync_device_partnership title source_organization
""".split()

MAILBOXES = """
    guid primary_smtp_address recipient_type recipient_type_details exchange_guid archive_guid
    external_directory_object_id object_identity object_name mail_alias display_name distinguished_name
    sam_account_name department email_addresses home_database mailbox_move_status when_created when_changed
    when_mailbox_created litigation_hold_enabled custom_attribute1 custom_attribute2 extension_custom_attribute1
    hidden_from_address_lists_enabled user_principal_name legacy_exchange_dn disabled_archive_guid
    forwarding_address forwarding_smtp_address deliver_to_mailbox_and_forward grant_send_on_behalf_to
    archive_status is_linked is_resource is_shared resource_capacity litigation_hold_date
    accept_messages_only_from languages recoverable_items_quota archive_quota mail_tip retention_comment
    scl_junk_enabled scl_junk_threshold max_safe_senders source_organization
""".split()
